"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text into pieces of bytes. Places where a piece of each ends cut the text into
groups that hold the same bytes in both; inside a group, tokens with a byte in common are linked. How
many documents link two ids tells which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.ngrams import text_blocks
from carewatch.llm.packing import _PATTERN, byte_symbols
from carewatch.operators.components import checkpointed
from carewatch.session import scratch_path

NEAR = 1 << 20  # linked id pairs whose counts are broadcast (16 bytes each); the others are joined
CUT = re.compile(r" (?<=\S )(?! *\Z)")  # a space after a word, unless only spaces follow
KNOWN, LONG = 20_000, 40  # parts of texts remembered twice over (about 300 bytes each), and their most characters


def _steps(totals: np.ndarray) -> np.ndarray:
    """What each running total adds to the one before it."""
    steps = totals.copy()
    steps[1:] -= totals[:-1]
    return steps


class Aligner:
    """A byte-level BPE vocabulary (the JSON text of its file) and a sentencepiece BPE model (its bytes).

    Both start a new token at a space that follows a word, so the parts between such spaces are aligned
    on their own. Those of common words are remembered.
    """

    def __init__(self, bytes_file: str, pieces_file: bytes):
        self.files = bytes_file, pieces_file
        self._made = False

    def __reduce__(self):
        return Aligner, self.files

    def _make(self) -> None:
        symbols, file = byte_symbols(), json.loads(self.files[0])
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self._a = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
        self._bytes_b = [self._piece(i) for i in range(self._b.get_piece_size())]
        most = max(len(self._bytes_b), max(ranks.values()) + 1)
        self._sizes_a, self._sizes_b = np.zeros(most, np.int64), np.array([len(b) for b in self._bytes_b])
        self._sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        # Every id in digits, with the mark that follows it inside a group and, further on, at the end of one (and of a part).
        # Eight bytes hold both, filled up with zeros.
        self._text_a, self._text_b = (np.array([f"{i}{mark}" for mark in marks for i in range(most)], "S8").view(np.int64) for marks in (",|", ",;\n"))
        self._most = most
        self._cuts = not any(b" " in piece.lstrip(b" ") for piece in self._bytes_b)  # a piece over two words rules out parts
        self._known: dict[str, tuple[bytes, int, int, bytes]] = {}
        self._older = self._known  # filled up before; parts that occur again move from here to the newer ones
        self._made = True

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray] | None:
        """Numbers of tokens, groups as text and linked pairs (see ``align_tokens``), a pair as often as it is linked.

        None if the text is empty or a tokenizer changes its bytes.
        """
        if not text:
            return None
        if not self._made:
            self._make()
        parts, known, older = CUT.split(text) if self._cuts else [text], self._known, self._older
        missing = dict.fromkeys([p for p in parts if p not in known])
        new = [p for p in missing if p not in older]
        known.update([(p, older[p]) for p in missing if p in older])
        if new:
            found = self._align_parts(new)
            if found is None:
                return None
            known.update(zip(new, found))
        groups, n_a, n_b, pairs = zip(*map(known.__getitem__, parts))
        for p in [p for p in new if len(p) > LONG]:
            del known[p]
        if len(known) > KNOWN:
            self._known, self._older = {}, known
        return sum(n_a), sum(n_b), b";".join(groups).decode(), np.frombuffer(b"".join(pairs), np.int64)

    def _align_parts(self, parts: list[str]) -> Iterator[tuple[bytes, int, int, bytes]] | None:
        """Groups, numbers of tokens and linked pairs of each part, or None if a tokenizer changes their bytes."""
        text = " ".join(parts)
        whole = (" " + text).encode()
        b = self._b.encode(text)
        if b"".join(map(self._bytes_b.__getitem__, b)) != whole:
            return None
        a, b = self._a.encode_to_numpy(" " + text).astype(np.int64), np.array(b)
        # For every byte offset: whether a token ends there, and how many end up to there.
        end_a, end_b = np.zeros((2, len(whole) + 1), bool)
        end_a[np.cumsum(self._sizes_a[a])] = end_b[np.cumsum(self._sizes_b[b])] = True
        upto_a, upto_b = np.cumsum(end_a), np.cumsum(end_b)
        # Each stretch of bytes between two ends of any token lies in one token of each tokenizer and links these.
        at = np.flatnonzero(end_a | end_b)
        pairs = ((a[upto_a[at] - end_a[at]] << 32) + b[upto_b[at] - end_b[at]]).tobytes()
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        if len(whole) > len(text) + 1:  # from characters to bytes
            ends = np.append(np.flatnonzero((np.frombuffer(whole, np.uint8) & 0xC0) != 0x80), len(whole))[ends]
        both = np.flatnonzero(end_a & end_b)
        groups = self._written(a, b, upto_a[both], upto_b[both], upto_b[ends])
        stops = (8 * np.searchsorted(at, ends) + 8).tolist()
        return zip(groups, *(_steps(upto[ends]).tolist() for upto in (upto_a, upto_b)),
                   [pairs[i:j] for i, j in zip([0, *stops], stops)])

    def _written(self, a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray, parts_b: np.ndarray) -> list[bytes]:
        """Groups of each part as text; the last three count the tokens up to the end of each group and part."""
        out = np.empty(len(a) + len(b), np.int64)
        counts_a, counts_b = _steps(stops_a), _steps(stops_b)
        # Before an id stand all ids of its own tokenizer up to it and those of the other one in earlier groups (for b: in this one too).
        at_a = np.arange(len(a)) + np.repeat(stops_b - counts_b, counts_a)
        at_b = np.arange(len(b)) + np.repeat(stops_a, counts_b)
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[stops_a - 1] += self._most
        marked_b[stops_b - 1] += self._most
        marked_b[parts_b - 1] += self._most
        out[at_a], out[at_b] = self._text_a[marked_a], self._text_b[marked_b]
        return out.tobytes().replace(b"\0", b"").split(b"\n")[:-1]


def read_aligner(folder: str | None = None, bytes_file: str = "byte_bpe_50k.json", pieces_file: str = "piece_bpe_32k.model") -> Aligner:
    """The tokenizers of two files in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, bytes_file), encoding="utf-8") as a, open(os.path.join(folder, pieces_file), "rb") as b:
        return Aligner(a.read(), b.read())


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_a, n_b, n_groups, groups, pairs, times.

    ``groups`` holds the ids of both tokenizers by number, ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds every linked pair of
    ids once, as the first tokenizer's id times 2^32 plus the other's, and ``times`` how often it is
    linked. Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens. Repeated
    rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def aligned(text: str | None) -> tuple:
        found = shared.value.align(text)
        if found is None:
            return 0, 0, 0, "", [], []
        n_a, n_b, groups, linked = found
        pairs, times = np.unique(linked, return_counts=True)
        return n_a, n_b, groups.count(";") + 1, groups, pairs, times

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t if isinstance(t, str) else "" for t in frame["text"]]
            for first, end in text_blocks(texts):
                made = pd.DataFrame([aligned(t) for t in texts[first:end]], columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                made.insert(0, "doc_id", frame["doc_id"].iloc[first:end].astype("Int64").to_numpy())
                yield made

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(rows, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"))


def count_links(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): documents that link a pair of ids, and whether no pair of its first id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = checkpointed(counts.withColumn("id", F.shiftright("pair", 32)))
    highest = counts.groupBy("id").agg(F.max("docs").alias("most"))  # at most one row per id of the vocabulary
    return counts.join(F.broadcast(highest), "id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def least_near(counts: DataFrame, near: int) -> int:
    """Smallest power of two such that at most ``near`` pairs are in that many documents or more."""
    level = F.floor(F.log2("docs")).cast("int")
    total, least = 0, 62
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > near:
            break
        least = row["level"]
    return 1 << least


def score_links(aligned: DataFrame, near: int = NEAR) -> DataFrame:
    """Replace pairs and times of ``aligned`` (see ``align_tokens``) by n_links, n_best and count_sum.

    A link's count is the number of documents that link its two ids. ``n_best`` are the links whose
    count is the highest of their first id, ties included; ``count_sum`` adds the counts of all links.
    Counts of the ``near`` most common pairs are broadcast and looked up; the rarer pairs of all
    documents are joined with theirs. Documents with equal ``groups_key`` hold the same links. ``aligned``
    is read several times and should be stored.
    """
    counts = checkpointed(count_links(aligned))
    common = F.col("docs") >= least_near(counts, near)
    held = counts.where(common).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(held[c].to_numpy(zero_copy_only=False) for c in ("pair", "docs", "best")))

    @F.pandas_udf("n_links long, n_best long, count_sum long, pairs array<long>, times array<long>")
    def looked_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        keys, docs, best = shared.value
        sizes = np.array([len(p) for p in pairs])
        row, own, n = np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64) for c in (pairs, times))
        at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
        known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
        sums = np.zeros((3, len(sizes)), np.int64)
        np.add.at(sums[0], row, n)
        np.add.at(sums[1], row[known], n[known] * best[at[known]])
        np.add.at(sums[2], row[known], n[known] * docs[at[known]])
        cuts = np.searchsorted(row[~known], np.arange(1, len(sizes)))
        far = [np.split(c[~known], cuts) if len(sizes) else [] for c in (own, n)]
        return pd.DataFrame({"n_links": sums[0], "n_best": sums[1], "count_sum": sums[2], "pairs": pd.Series(far[0], dtype=object), "times": pd.Series(far[1], dtype=object)})

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    found = aligned.select(*kept, looked_up("pairs", "times").alias("__f"))
    rare = (found.where("size(__f.pairs) > 0").select("groups_key", "__f.pairs", "__f.times").dropDuplicates(["groups_key"])
            .select("groups_key", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("groups_key", "l.pairs", "l.times")
            .join(counts.where(~common), F.col("pairs") == F.col("pair"))
            .groupBy("groups_key").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("__best"), F.sum(F.col("times") * F.col("docs")).alias("__sum")))
    return found.join(rare, "groups_key", "left").select(
        *kept, "__f.n_links", (F.col("__f.n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("__f.count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"))


def stored(aligned: DataFrame) -> DataFrame:
    """``aligned`` with a digest ``groups_key`` in place of the groups' text, written to the shared scratch folder and read back."""
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned-tokens")
    key = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_key")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", key, "pairs", "times").write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
