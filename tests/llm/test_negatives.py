"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from carewatch.llm.negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        vector = [round((x + rng.gauss(0, 0.4)) * 4) / 16 for x in centre]  # coarse values make ties
        rows.append((i, rng.randrange(3), vector, "x"))
    rows += [(n + i, 1, [0.5] * 6, "x") for i in range(n // 3)]  # one very common vector
    odd = [None, [0.1, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [], [1.0, 2.0], [3.0, 1.0], [2.0, 2.0], [1e9] * 6]
    rows += [(10_000 + 10 * i, i % 2, v, "x") for i, v in enumerate(odd)]
    return rows + [(20_000, None, [0.5] * 6, "x"), (None, 1, [0.5] * 6, "x")] + rows[:4]


def _plain(rows, scale=256):
    valid = {}
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            valid[vec_id] = label, [min(math.floor(scale * x), 1 << 28) for x in vector]
    out = set()
    for a, (label, vector) in valid.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in valid.items()
                        if i != a and len(other) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, r, i, -p, -n) for r, (n, i, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("tile, anchors", [(1 << 15, 1 << 15), (90, 20)])
def test_equal_to_ranking_all_rows(spark, tile, anchors):
    rows = _rows(3, 400)
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, tile=tile, anchors=anchors).collect()
    want = _plain(rows)
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_no_rows_no_anchors_no_positives(spark):
    rows = spark.createDataFrame([(10, 1, [1.0], "x"), (11, 2, [1.0], "x")], SCHEMA)
    for table, anchors in ((rows.limit(0), F.lit(True)), (rows, F.lit(False)), (rows, F.lit(True))):
        assert mine_negatives(table, anchors).collect() == []
