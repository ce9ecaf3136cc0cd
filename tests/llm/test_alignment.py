"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carewatch.llm import alignment
from carewatch.llm.alignment import align_tokens, read_aligner, score_links, stored
from carewatch.llm.packing import byte_symbols

TEXTS = ["The quick brown fox", "The quick brown foxes  jumped\n\nover", "unbelievably Übergröße naïve 日本語 text",
         "<|endoftext|> </s> <s> plain", " leading space", "trailing ", "é combining ▁ mark", "tab\tand space", "🙂🙂 ok",
         "x" * 3000, "1234567 89.5%", "The quick brown fox", "", None, " ", "a", "The the THE"]


def _plain(text):
    """Token ids and byte ranges of both tokenizers, straight from their own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = byte_symbols()
    found = a.encode(" " + text, add_special_tokens=False)
    tokens_a = list(zip(found.ids, [bytes(symbols[c] for c in t) for t in found.tokens]))
    tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
    ranges = []
    for tokens in (tokens_a, tokens_b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return None
        at, own = 0, []
        for i, token in tokens:
            own.append((i, at, at + len(token)))
            at += len(token)
        ranges.append(own)
    return ranges


def test_groups_links_and_counts(spark):
    plain = {i: _plain(t) if t else None for i, t in enumerate(TEXTS)}
    assert plain[6] is None  # a text with the mark that pieces write for a space
    links = {i: [(x[0], y[0]) for x in r[0] for y in r[1] if max(x[1], y[1]) < min(x[2], y[2])] for i, r in plain.items() if r}
    docs = Counter(pair for own in links.values() for pair in set(own))
    highest = Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)

    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    aligned = align_tokens(table, read_aligner())
    groups = {r.doc_id: r.groups for r in aligned.select("doc_id", "groups").collect()}
    rows = stored(aligned)
    for near in (1 << 20, 20, 0):  # all counts broadcast, some, none
        got = {r.doc_id: r for r in score_links(rows, near).collect()}
        assert len(got) == len(TEXTS)
        for i, ranges in plain.items():
            r = got[i]
            if ranges is None:
                assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_key, groups[i]) == (0, 0, 0, 0, 0, 0, "", "")
                continue
            a, b = ranges
            cuts = sorted({x[2] for x in a} & {y[2] for y in b})
            text = ";".join("|".join(",".join(str(i) for i, start, end in own if first <= start and end <= last) for own in ranges)
                            for first, last in zip([0, *cuts], cuts))
            assert groups[i] == text
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(cuts), len(links[i]))
            assert r.n_best == sum(docs[p] == highest[p[0]] for p in links[i])
            assert r.count_sum == sum(docs[p] for p in links[i])


def test_empty_table_and_rows_without_ids(spark):
    table = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    assert score_links(stored(align_tokens(table.limit(0), read_aligner()))).collect() == []
    rows = score_links(stored(align_tokens(table, read_aligner())), near=0).select(F.struct("n_links", "count_sum").alias("r")).collect()
    assert len(rows) == 3 and len({r.r for r in rows}) == 1 and rows[0].r.count_sum == 3 * rows[0].r.n_links


def test_parts_of_texts_align_like_whole_texts(monkeypatch):
    texts = [t for t in TEXTS if t] + ["a  b", "a \n b", "end \n", "x;\r y", "it 's", "a\x1c b", "a\u00a0 b", "  two", "two  ", "naïve naïve café"]
    whole = read_aligner()
    whole.align("a")
    whole._cuts = False
    for known in (3, 40_000):  # words forgotten soon, and remembered
        monkeypatch.setattr(alignment, "KNOWN", known)
        parts = read_aligner()
        for text in texts * 2:
            a, b = parts.align(text), whole.align(text)
            assert (a is None) == (b is None) and (a is None or a[:3] == b[:3] and a[3].tolist() == b[3].tolist())


def test_words_seen_before_are_not_tokenized_again(monkeypatch):
    aligner, cut = read_aligner(), []
    aligner.align("The quick brown fox")
    align_parts = aligner._align_parts
    monkeypatch.setattr(aligner, "_align_parts", lambda parts: cut.append(parts) or align_parts(parts))
    aligner.align("The brown fox is quick")
    assert cut == [["is"]]
