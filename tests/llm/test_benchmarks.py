"""Benchmark passages in documents against a plain search over all windows."""

from __future__ import annotations

import random
import re

from carewatch.llm.benchmarks import find_passages

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, size):
    words, hit, found = _words(text), set(), set()
    for item, own in items:
        own = _words(own)
        for window in [own[i:i + size] for i in range(max(len(own) - size, 0) + 1)] if own else []:
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


def _texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Cat", "DOG", "é", "É", "été2", "xİy", "7", "_", "--", "日本", "z"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", ", ", "\x7f", " "]) for _ in range(n))

    items = [(i, text(rng.randrange(1, 9))) for i in range(25)] + [(25, None), (26, ""), (27, "-- !"), (None, "z z z"), (3, "dog dog"), (10, "cat é 7")]
    docs = [(i, text(rng.randrange(0, 60)), "kept") for i in range(60)] + [(60, None, "kept"), (61, "", "kept"), (62, "z " * 5000, "kept"), (None, "Z z Z", "kept")]
    return items + items[:2], docs + docs[:3]


def test_hits_equal_a_plain_search_with_one_and_many_automata(spark):
    items, docs = _texts(4)
    table = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")  # a column with a result's name
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for entries in (100_000, 7):
        rows = find_passages(table, benchmark, words=4, entries=entries).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"]) == _plain(r.text, items, 4), r
            cut = [w for p in r.passages for w in _words(r.text[p.start:p.end])]
            assert len(cut) == r.n_hit
            assert all(p.start == 0 or not PLAIN.match(r.text[p.start - 1].lower()) for p in r.passages)
        assert any(r.n_hit for r in rows) and any(not r.n_hit and r.n_words for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row, = find_passages(docs, none).collect()
    assert (row.n_words, row.n_hit, row["items"], row.passages) == (2, 0, [], [])
    assert find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
