"""Distributed row numbering against a local sort."""

from __future__ import annotations

import random

from carewatch.operators.ordering import combine_rows, number_rows


def test_number_rows_follows_the_order(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, 1, 2, 2, 3]), rng.randrange(100)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, k int, v int")
    got = [(r.row_no, r.id) for r in number_rows(df, ["k", "v", "id"], partitions=7).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_combine_rows(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("q",)], "y string")
    assert combine_rows(a, b).collect()[0].asDict() == {"x": 1, "y": "q"}
