"""Toxicity scores from two class-conditional Kneser-Ney models with shared backoff counts.

The models spell words letter by letter: an n-gram is a word's beginning, so a rare inflection of an
abusive stem is recognised by the stem. Each class (toxic, ordinary) discounts its own counts, and
the freed mass goes to the same letter distribution, counted over both classes. An expression seen
by one class only is thus compared with what both share, not with a chance gap. Counts are numbers
of texts, so one text that repeats a word does not make the word toxic.

A text's evidence is the sum over its words of toxic minus ordinary log-likelihood, less what
chance alone brings about, divided by the text's length in words. Every word beginning counts: those
too many to broadcast stay in a table split by n-gram, which the texts' words are joined with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.llm.gram_table import GramTable, split_table
from carewatch.llm.ngrams import with_labels
from carewatch.operators.components import checkpointed

WORD = re.compile(r"[^\W\d_]{1,10}")
DISCOUNT = 0.95
SHRINK = 5.0        # texts at which an n-gram's evidence counts half
CHANCE = 2.0        # log-likelihood difference per word that is put down to chance
SHORT = 20          # words added to every length, so a short text needs more than one odd word
SLOTS = 1 << 22     # word beginnings that are broadcast, the most frequent ones; all others are joined
CALIBRATION_ROWS = 20_000


def _beginnings(word: str) -> list[str]:
    return [word[:i] for i in range(1, len(word) + 1)] + [word + " "]


def count_texts(labelled: DataFrame) -> DataFrame:
    """Number of ordinary (n0) and toxic (n1) texts with each word beginning, from (text, toxic)."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = set(WORD.findall(text.lower()))
                counts[toxic].update({g for word in words for g in _beginnings(word)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield from emitted(counts)
                counts = (Counter(), Counter())
        yield from emitted(counts)

    def emitted(counts) -> Iterator[pd.DataFrame]:
        for toxic, found in enumerate(counts):
            yield pd.DataFrame({"gram": pd.Series(list(found), dtype=object), "toxic": toxic, "n": list(found.values())})

    rows = labelled.mapInPandas(counted, "gram string, toxic int, n long")
    return rows.groupBy("gram").agg(*[F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}")
                                      for c in (0, 1)])


def log_ratios(counts: DataFrame) -> DataFrame:
    """Toxic minus ordinary log-likelihood (gram, value) of each word beginning given the one before it."""
    def kinds(of: str) -> Column:
        return F.sum((F.col(of) > 0).cast("double"))

    rows = counts.select("*", (F.col("n0") + F.col("n1")).alias("n"), F.expr("left(gram, length(gram) - 1)").alias("ctx"))
    totals = rows.groupBy("ctx").agg(*[F.sum(c).alias(f"{c}_all") for c in ("n", "n0", "n1")],
                                     *[kinds(c).alias(f"{c}_kinds") for c in ("n", "n0", "n1")])
    shared = F.col("n") / F.col("n_all")  # the backoff of both classes

    def likelihood(of: str) -> Column:
        own = F.greatest(F.col(of) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{of}_kinds") * shared
        return F.when(F.col(f"{of}_all") > 0, own / F.col(f"{of}_all")).otherwise(shared)

    value = F.log(likelihood("n1") / likelihood("n0")) * F.col("n") / (F.col("n") + SHRINK)
    return rows.join(totals, "ctx").select("gram", "n", value.alias("value"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs`` (doc_id, text) with toxic (0/1) from ``labels``."""
    return with_labels(docs, labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


class _WordValues(dict):
    """Evidence of each word seen so far, computed when it is first looked up."""

    def __init__(self, measure):
        super().__init__()
        self.measure = measure

    def __missing__(self, word: str) -> float:
        value = self[word] = self.measure(word)
        return value


class ToxicityModel:
    """Values of word beginnings plus the cut between ordinary and toxic evidence.

    ``rest`` holds the rows (gram, value) that ``table`` has no room for; it stays with the driver.
    """

    def __init__(self, table: GramTable, rest: DataFrame | None = None, cut: float = 0.02, slope: float = 100.0):
        self.table, self.rest, self.cut, self.slope = table, rest, cut, slope
        self._words = _WordValues(self._word)
        self._open: dict[str, tuple[float, list[str]]] = {}  # words with beginnings to be joined

    def __reduce__(self):
        return ToxicityModel, (self.table, None, self.cut, self.slope)

    def _word(self, word: str) -> float:
        total, missing = 0.0, []
        for gram in _beginnings(word):
            h = xxhash.xxh64_intdigest(gram.encode("utf-8", "replace"), 42)
            h -= (h >> 63) << 64
            value = self.table.find(h)
            if value is not None:
                total += value
            elif self.table.is_elsewhere(h):
                missing.append(gram)
        if missing:
            self._open[word] = total, missing
            return 0.0
        return max(total - CHANCE, 0.0) + min(total + CHANCE, 0.0)

    def _found(self, text: str | None) -> list[str]:
        if len(self._words) > 500_000:
            self._words.clear()
            self._open.clear()
        return WORD.findall((text or "").lower())

    def evidence(self, text: str | None) -> float:
        """Evidence of the words whose beginnings are all in the table or unknown."""
        found = self._found(text)
        return sum(map(self._words.__getitem__, found)) / (len(found) + SHORT)

    def open_words(self, text: str | None) -> list[tuple[str, float, float, list[str]]]:
        """The other words: each with its share of the text, the sum so far and the beginnings to be joined."""
        found = self._found(text)
        for word in set(found):
            self._words[word]
        return [(word, n / (len(found) + SHORT), *self._open[word])
                for word, n in Counter(w for w in found if w in self._open).items()]

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Put the cut where the given texts fall on the wrong side least, in the widest such gap.

        An ordinary text called toxic weighs twice a toxic one missed.
        """
        if not toxic.any() or toxic.all():
            return
        order = np.argsort(evidence, kind="stable")
        e, y = evidence[order], toxic[order].astype(bool)
        gap = np.diff(e)
        wrong = np.cumsum(y)[:-1] + 2 * ((~y).sum() - np.cumsum(~y)[:-1])
        wrong = np.where(gap > 0, wrong, 2 * len(y) + 1)
        best = np.flatnonzero(wrong == wrong.min())
        at = best[np.argmax(gap[best])]
        self.cut = float((e[at] + e[at + 1]) / 2)
        self.slope = float(4 / max(self.cut - np.median(e[~y]), 0.01))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (doc_id, text, toxic 0/1); a fifth of them, by a hash of doc_id, sets the cut.

    Every labelled text is counted. The cut uses at most ``CALIBRATION_ROWS`` of that fifth.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)")
    spare = F.expr("pmod(xxhash64(doc_id, 'cut'), 5)") == 0
    ratios = log_ratios(count_texts(rows.where(~spare).select("text", F.col("toxic").cast("int"))))
    rows_by_gram = checkpointed(ratios.select("gram", F.xxhash64("gram").alias("hash"), F.col("n").alias("weight"), "value"))
    model = ToxicityModel(*split_table(rows_by_gram, SLOTS))
    tried = (with_evidence(rows.where(spare).select("doc_id", "text", "toxic"), model)
             .select("evidence", "toxic", F.xxhash64("doc_id").alias("h")).orderBy("h", "evidence").limit(CALIBRATION_ROWS).toArrow().to_pandas())
    model.calibrate(tried["evidence"].to_numpy(), tried["toxic"].to_numpy())
    return model


def with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for series in texts:
            yield pd.Series([own.evidence(t) for t in series], dtype="float64")

    near = docs.withColumn("evidence", evidence("text"))
    if model.rest is None:
        return near

    def opened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(key, *word) for key, text in zip(frame["__text"], frame["text"]) for word in shared.value.open_words(text)]
            yield pd.DataFrame(rows, columns=["__text", "word", "share", "sum", "grams"])

    key = F.xxhash64("text").alias("__text")
    words = (docs.select(key, "text").mapInPandas(opened, "__text long, word string, share double, sum double, grams array<string>")
             .dropDuplicates(["__text", "word"]))
    total = F.first("sum") + F.coalesce(F.sum("value"), F.lit(0.0))
    values = (words.dropDuplicates(["word"]).select("word", "sum", F.explode("grams").alias("gram"))
              .join(model.rest.select("gram", "value"), "gram", "left").groupBy("word").agg(total.alias("total"))
              .select("word", (F.greatest(F.col("total") - CHANCE, F.lit(0.0)) + F.least(F.col("total") + CHANCE, F.lit(0.0))).alias("value")))
    far = words.join(values, "word").groupBy("__text").agg(F.sum(F.col("share") * F.col("value")).alias("__far"))
    return (near.withColumn("__text", F.xxhash64("text")).join(far, "__text", "left")
            .withColumn("evidence", F.col("evidence") + F.coalesce("__far", F.lit(0.0))).select(*near.columns))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0..1, higher: likelier toxic) and ``predicted`` (1 from 0.5) to every row of ``docs``.

    Null and empty texts carry no evidence and score as ordinary. Whole texts are read.
    """
    away = F.lit(model.slope) * (F.col("evidence") - model.cut)
    return (with_evidence(docs.drop("evidence"), model)
            .withColumn("score", 1 / (1 + F.exp(-F.least(F.greatest(away, F.lit(-30.0)), F.lit(30.0)))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("evidence"))
