"""Character n-gram counts and Kneser-Ney tables, shared by the language-model operators.

Counting and smoothing are Spark jobs over distinct n-grams: counts are summed, joined with the
totals of their contexts and with the next shorter n-gram, all partitioned by n-gram. Scoring looks
n-grams up by 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators.components import checkpointed

START, END = "\x02", "\x03"
BLOCK_CHARS = 1 << 20
BROADCAST_LABELS = 2_000_000  # about 150 MB in memory
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_KIND = 0xC2B2AE3D27D4EB4F  # sets lengths and contexts apart by more than a change of characters does


def text_blocks(texts: list[str], limit: int = BLOCK_CHARS, most: int = 2_000) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most`` consecutive texts, of about ``limit`` characters (a longer text stands alone)."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) > limit or i - first == most):
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


class Windows:
    """Hashes of all n-grams of some texts, each text framed by start and end marks.

    ``at`` holds the position of every predicted character in ``joined``; ``hashed(k)`` gives the
    hash of the ``k`` characters that end there, ``before(k)`` that of the ``k`` characters before it.
    """

    def __init__(self, texts: list[str], order: int):
        pad = START * (order - 1)
        self.order = order
        self.joined = "".join([pad + t + END for t in texts])
        codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.codes = codes + np.uint64(1)
        lengths = np.array([len(t) + 1 for t in texts])
        self.ends = np.cumsum(lengths)
        self.lengths = lengths
        self.at = np.arange(self.ends[-1]) + np.repeat((order - 1) * np.arange(1, len(texts) + 1), lengths)

    def _ending(self, at: np.ndarray, k: int) -> np.ndarray:
        if 2 * len(at) > len(self.codes):  # hashing at every position in turn is faster than picking most of them
            starts = len(self.codes) - k + 1
            out = np.zeros(starts, np.uint64)
            for i in range(k):
                out *= _BASE
                out += self.codes[i:starts + i]
            return out[at - (k - 1)]
        out = np.zeros(len(at), np.uint64)
        for back in range(k - 1, -1, -1):
            out *= _BASE
            out += self.codes[at - back]
        return out

    def hashed(self, k: int, rows=slice(None)) -> np.ndarray:
        return self._ending(self.at[rows], k)

    def before(self, k: int, rows=slice(None)) -> np.ndarray:
        return self._ending(self.at[rows] - 1, k)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Mean of one value per predicted character over each text."""
        return np.add.reduceat(values, self.ends - self.lengths) / self.lengths


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, ...) that have a label, with it; ``labels`` holds each doc_id once.

    Up to ``BROADCAST_LABELS`` labels are broadcast, so no text moves to meet its label. More are joined
    as Spark sees fit.
    """
    few = labels.count() <= BROADCAST_LABELS
    return docs.join(F.broadcast(labels) if few else labels, "doc_id")


def block_ngrams(texts: list[str], order: int) -> pd.DataFrame:
    """Counts (gram, n) of the character n-grams of some texts."""
    w = Windows(texts, order)
    _, first, n = np.unique(w.hashed(order), return_index=True, return_counts=True)
    grams = [w.joined[i - order + 1:i + 1] for i in w.at[first].tolist()]
    return pd.DataFrame({"gram": pd.Series(grams, dtype=object), "n": n})


def count_ngrams(docs: DataFrame, order: int, lower: bool) -> DataFrame:
    """Counts of the character n-grams of ``docs`` (columns text, cls) as (cls, gram, n)."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cls, group in frame.groupby("cls"):
                texts = [t.lower() if lower else t for t in group["text"]]
                for a, b in text_blocks(texts):
                    yield block_ngrams(texts[a:b], order).assign(cls=cls)

    rows = docs.select("cls", "text").dropna().mapInPandas(counted, "cls int, gram string, n long")
    return rows.groupBy("cls", "gram").agg(F.sum("n").alias("n"))


def all_orders(grams: DataFrame, order: int) -> DataFrame:
    """Adjusted counts of every order from counts (gram, n) of the highest: (k, gram, a).

    The highest order keeps its counts. A shorter n-gram counts the different characters seen before
    it (continuation count), which is what Kneser-Ney smoothing backs off to.
    """
    top = grams.select(F.lit(order).alias("k"), "gram", F.col("n").alias("a"))
    if order == 1:
        return top
    longer = grams.select(F.lit(order - 1).alias("k"), "gram")  # these are different already
    if order > 2:
        shorter = grams.select(F.explode(F.sequence(F.lit(1), F.lit(order - 2))).alias("k"), "gram")
        longer = longer.unionByName(shorter.select("k", F.expr("right(gram, k + 1)").alias("gram")).distinct())
    return top.unionByName(longer.groupBy("k", F.expr("right(gram, k)").alias("gram")).agg(F.count(F.lit(1)).alias("a")))


def with_discounts(counts: DataFrame, order: int) -> DataFrame:
    """Add modified Kneser-Ney terms to (k, gram, a): own = discounted share, rest = context's backoff mass.

    ``total`` sums a context's counts, and ``leads`` marks one n-gram of each context. The three discounts
    of each order (for counts 1, 2 and more) come from the counts of counts, one row per order. N-grams move
    once, to meet the others of their context.
    """
    context = Window.partitionBy("k", "ctx")
    kinds = {1: F.col("a") == 1, 2: F.col("a") == 2, 3: F.col("a") > 2}
    met = checkpointed(counts.withColumn("ctx", F.expr("left(gram, k - 1)")).select(
        "k", "gram", "ctx", "a", F.sum("a").over(context).alias("total"), (F.min("gram").over(context) == F.col("gram")).alias("leads"),
        *[F.sum(kind.cast("int")).over(context).cast("int").alias(f"n{i}") for i, kind in kinds.items()]))
    seen = met.groupBy("k").agg(*[F.count_if(F.col("a") == i).alias(f"c{i}") for i in (1, 2, 3, 4)]).collect()
    cuts = {row["k"]: discounts([row[f"c{i}"] for i in (1, 2, 3, 4)]) for row in seen}
    cut = F.lit([cuts.get(k, discounts([0] * 4)) for k in range(1, order + 1)])[F.col("k") - 1]
    rest = sum((cut[i - 1] * F.col(f"n{i}") for i in (2, 3)), cut[0] * F.col("n1")) / F.col("total")
    own = (F.col("a") - cut[F.least("a", F.lit(3)).cast("int") - 1]) / F.col("total")
    return met.select("k", "gram", "ctx", "a", "total", "leads", own.alias("own"), rest.alias("rest"))


def discounts(seen: list[int]) -> list[float]:
    """What is taken from counts of 1, 2 and more, given how many n-grams have the counts 1 to 4."""
    y = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] + seen[1] else 0.5
    raw = [i - (i + 1) * y * seen[i] / seen[i - 1] if seen[i - 1] else 0.5 for i in (1, 2, 3)]
    return [max(0.1, min(x, i - 0.1)) for i, x in enumerate(raw, 1)]


def interpolated(terms: DataFrame, order: int) -> DataFrame:
    """Probabilities (gram, a, p) from ``with_discounts``, interpolated from order 1 upwards."""
    alphabet = terms.where("k = 1").agg((F.count(F.lit(1)) + 1).alias("size"))
    levels = [checkpointed(terms.where("k = 1").crossJoin(F.broadcast(alphabet))
                           .select("gram", "a", (F.col("own") + F.col("rest") / F.col("size")).alias("p")))]
    for k in range(2, order + 1):
        shorter = levels[-1].select(F.col("gram").alias("tail"), F.col("p").alias("p_tail"))
        level = terms.where(F.col("k") == k).withColumn("tail", F.expr(f"right(gram, {k - 1})")).join(shorter, "tail")
        levels.append(checkpointed(level.select("gram", "a", (F.col("own") + F.col("rest") * F.col("p_tail")).alias("p"))))
    return reduce(DataFrame.unionByName, levels)


def table_keys(hashes: np.ndarray, k: int, context: bool) -> np.ndarray:
    """Signed 64-bit keys of n-grams of ``k`` characters, or of contexts of that length."""
    mixed = (hashes + np.uint64((2 * k + context) * _KIND % (1 << 64))) * _SPREAD
    mixed ^= mixed >> np.uint64(32)
    mixed *= _BASE
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def string_hashes(grams: list[str], k: int) -> np.ndarray:
    """Hashes of strings of ``k`` characters, equal to those of ``Windows``."""
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, k)
    hashes = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        hashes = hashes * _BASE + column.astype(np.uint64) + np.uint64(1)
    return hashes


def keyed(rows: DataFrame) -> DataFrame:
    """Rows (gram, context, value, weight) as (hash, value, weight); context tells contexts from n-grams."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (k, context), group in frame.groupby([frame["gram"].str.len(), "context"]):
                yield pd.DataFrame({"hash": table_keys(string_hashes(list(group["gram"]), int(k)), int(k), bool(context)),
                                    "value": group["value"].to_numpy(), "weight": group["weight"].to_numpy()})

    return rows.select("gram", "context", "value", "weight").mapInPandas(hashed, "hash long, value double, weight long")
