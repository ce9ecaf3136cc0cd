"""Likeness of fingerprints against the exact share of common word runs, and vectors of several lengths."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from carewatch.llm.embeddings import near_duplicate_vectors
from carewatch.llm.fingerprints import _RUNS, ENDS, LANES, compare_with_edits, fingerprint_vector, likeness, word_runs


def _words(rng, n):
    return ["".join(rng.choice("abcdehilnorst") for _ in range(rng.randrange(2, 9))) for _ in range(n)]


def _cosine(a: str, b: str) -> float:
    x, y = (Counter(re.findall(_RUNS, t)) for t in (a, b))
    size = math.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
    return sum(n * y[r] for r, n in x.items()) / size if size else 0.0


def test_one_word_more_or_less_keeps_texts_alike(spark):
    rng = random.Random(2)
    words = _words(rng, 800)
    line = " ".join(words)
    changed = ["new " + line, " ".join(words[:5] + words[6:]), " ".join(words[:400] + ["extra"] + words[400:]), line + "  "]
    rows = spark.createDataFrame([(line, c) for c in changed], "a string, b string")
    near = [r[0] for r in rows.select(likeness(fingerprint_vector(F.col("a")), fingerprint_vector(F.col("b")))).collect()]
    assert min(near) > 0.9, near


def test_both_likenesses_estimate_the_share_of_common_runs(spark):
    rng = random.Random(3)
    words = _words(rng, 600)
    texts = [" ".join(words[:300]), " ".join(words[:200] + words[300:400]), " ".join(words[300:]), " ".join(words[250:550]), "", None, "one"]
    rows = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        for got, other in ((rows[i].near_edited, edited), (rows[i].near_next, after)):
            want = 1.0 if text == other else _cosine(text, other)
            assert abs(got - want) < 0.3, (i, got, want)


def test_runs_end_after_certain_last_letters(spark):
    rng = random.Random(5)
    letters = [chr(c) for c in [*range(0x21, 0x7F), *range(0xA1, 0x700), *range(0x4E00, 0x4E20), 0x1F600, 0x1F604] if chr(c).strip()]
    lines = [["".join(rng.choices(letters, k=rng.randrange(1, 4))) for _ in range(200)] for _ in range(20)] + [["и"] * 70, ["x"] * 64]
    want = []
    for line in lines:
        run = []
        for word in line:
            run.append(word)
            if word[-1] in ENDS or len(run) == 32:
                want.append(" \t".join(run))
                run = []
        want += [" \t".join(run)] * bool(run)
    text = "\n".join(" \t".join(line) for line in lines)
    assert spark.createDataFrame([(text,)], "text string").select(word_runs(F.col("text"))).first()[0] == want


def test_each_text_is_cut_into_runs_once(spark):
    rows = compare_with_edits(spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 3  # documents, the same as next documents, and edited texts


def test_counters_of_each_vector_are_unpacked_once(spark):
    rows = compare_with_edits(spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("slice(") == 3 * LANES  # of a text, its edited version and the next text


def test_vectors_of_every_length_are_compared(spark):
    rng = random.Random(4)
    rows = []
    for size in (2, 5, 40):
        centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
        rows += [[x + rng.gauss(0, 0.15) for x in rng.choice(centres)] for _ in range(40 if size == 5 else 15)]
    rows += [[1.0, 1.0, 1.0], [2.0, 2.0, 2.0], [0.0, 0.0], [], None, [1.0]]
    valid = {i: v for i, v in enumerate(rows) if v and any(v)}

    def linked(a, b):
        return len(a) == len(b) and sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b) >= 0.9

    near = {i: {j for j in valid if i in valid and j != i and linked(valid[i], valid[j])} for i in range(len(rows))}
    root = {i: i for i in near}
    for _ in near:
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in near}
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert got == {i: (len(near[i]), root[i], root[i] == i) for i in near}


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []
