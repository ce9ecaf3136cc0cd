"""Text quality by perplexity under a modified Kneser-Ney model of trusted text.

The model holds character n-grams of all texts labelled as good. Their counts are summed and joined with
context totals and shorter n-grams in Spark, split by n-gram. A document is kept if its perplexity is
at most its language's limit. Limits are set from quantiles over all trusted texts, each measured by a
model of other texts, since a model finds the texts it holds too likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.gram_table import GramTable, split_table
from carewatch.llm.ngrams import (Windows, all_orders, count_ngrams, interpolated, keyed, string_hashes, table_keys,
                                  text_blocks, with_discounts, with_labels)
from carewatch.operators.components import checkpointed

ORDER = 5
SLOTS = 1 << 22           # n-grams and contexts that are broadcast, the most frequent ones; all others are joined
SCORED_CHARS = 1 << 18    # characters scored at once, which bounds a task's memory
SHORT = 30                # characters added to every length, so a text of few letters is not rejected by chance
LANGUAGES = 10_000        # languages with a limit of their own at most; each holds that share of the trusted texts
HIGH, SPREAD = 0.99, 1.0  # the limit lies above the HIGH quantile by SPREAD times its distance from the median


class PerplexityModel:
    """Log-probabilities per n-gram and backoff weights per context.

    ``rest`` holds the rows (hash, value) that ``table`` has no room for, ``grams`` the counts (gram, n) that
    the model was made of; both stay with the driver.
    """

    def __init__(self, table: GramTable, rest: DataFrame | None, order: int, unseen: float, grams: DataFrame | None = None):
        self.table, self.rest, self.order, self.unseen, self.grams = table, rest, order, unseen, grams

    def __reduce__(self):
        return PerplexityModel, (self.table, None, self.order, self.unseen)

    def _logs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every character, and which ones need n-grams that are not in the table (0 there)."""
        total, far = np.zeros(len(w.at)), np.zeros(len(w.at), bool)
        open_rows = np.arange(len(w.at))
        for k in range(self.order, 0, -1):
            value, known, elsewhere = self.table.get(table_keys(w.hashed(k, open_rows), k, False))
            total[open_rows] += value
            far[open_rows[elsewhere]] = True
            open_rows = open_rows[~known & ~elsewhere]
            if not len(open_rows):
                break
            if k > 1:
                value, _, elsewhere = self.table.get(table_keys(w.before(k - 1, open_rows), k - 1, True))
                total[open_rows] += value
                far[open_rows[elsewhere]] = True
            else:
                total[open_rows] += self.unseen
        total[far] = 0
        return total, far

    def log_perplexity(self, texts: list[str]) -> np.ndarray:
        """Negative log-probability of each text, its end included, per character (``SHORT`` more counted)."""
        out = np.zeros(len(texts))
        for a, b in text_blocks(texts, SCORED_CHARS):
            w = Windows(texts[a:b], self.order)
            out[a:b] = -w.per_text(self._logs(w)[0]) * w.lengths / (w.lengths + SHORT)
        return out

    def open_windows(self, text: str) -> tuple[list[str], np.ndarray]:
        """Character windows of a text that need a join, and the share of each in the text."""
        w = Windows([text], self.order)
        at = w.at[self._logs(w)[1]]
        windows, n = np.unique(np.array([w.joined[i - self.order + 1:i + 1] for i in at.tolist()], object), return_counts=True)
        return list(windows), n / (len(text) + 1 + SHORT)

    def steps(self, windows: list[str]) -> pd.DataFrame:
        """Lookups of each window in the order of backoff: even steps end it, odd ones are contexts' weights."""
        parts = [pd.DataFrame({"window": windows, "step": 2 * self.order, "value": self.unseen, "hash": 0, "far": False})]
        for k in range(self.order, 0, -1):
            for context in (False, True)[:1 + (k > 1)]:
                size = k - context
                hashes = table_keys(string_hashes([x[self.order - k:self.order - context] for x in windows], size), size, context)
                value, known, far = self.table.get(hashes)
                part = pd.DataFrame({"window": windows, "step": 2 * (self.order - k) + context, "value": value.astype(float), "hash": hashes, "far": far})
                parts.append(part[known | far])
        return pd.concat(parts)


def fit(trusted: DataFrame, order: int = ORDER) -> PerplexityModel:
    """Model of the column ``text`` of all rows of ``trusted``."""
    return smoothed(checkpointed(count_ngrams(trusted.select(F.lit(0).alias("cls"), "text"), order, lower=False).select("gram", "n")), order)


def together(first: PerplexityModel, second: PerplexityModel) -> PerplexityModel:
    """Model of the texts of two models."""
    return smoothed(checkpointed(first.grams.unionByName(second.grams).groupBy("gram").agg(F.sum("n").alias("n"))), first.order)


def smoothed(grams: DataFrame, order: int) -> PerplexityModel:
    """Model of n-gram counts (gram, n) of the highest order."""
    terms = with_discounts(all_orders(grams, order), order)
    first = terms.where("k = 1").agg(F.max("rest").alias("rest"), F.count(F.lit(1)).alias("kinds")).first()
    unseen = float(np.log((first["rest"] or 1.0) / ((first["kinds"] or 0) + 1)))
    probable = interpolated(terms, order).select("gram", F.lit(False).alias("context"), F.log("p").alias("value"), F.col("a").alias("weight"))
    contexts = terms.where("k > 1 and leads").select(F.col("ctx").alias("gram"), F.lit(True).alias("context"), F.log("rest").alias("value"),
                                                     F.col("total").alias("weight"))
    # Every order brings as many partitions as all terms have; together they need no more.
    rows = checkpointed(keyed(probable.unionByName(contexts).coalesce(max(1, terms.rdd.getNumPartitions()))))
    return PerplexityModel(*split_table(rows, SLOTS), order, unseen, grams)


def with_perplexity(docs: DataFrame, model: PerplexityModel) -> DataFrame:
    """Add ``log_perplexity`` (per character; null texts count as empty) to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(shared.value.log_perplexity([t or "" for t in series]))

    near = docs.withColumn("log_perplexity", measured("text"))
    if model.rest is None:
        return near

    def opened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame["__text"], frame["text"]):
                windows, share = shared.value.open_windows(text)
                yield pd.DataFrame({"__text": key, "window": pd.Series(windows, dtype=object), "share": share})

    def looked_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield shared.value.steps(list(frame["window"]))

    text = F.coalesce("text", F.lit(""))
    windows = (docs.select(F.xxhash64(text).alias("__text"), text.alias("text"))
               .mapInPandas(opened, "__text long, window string, share double").dropDuplicates(["__text", "window"]))
    steps = windows.select("window").distinct().mapInPandas(looked_up, "window string, step int, value double, hash long, far boolean")
    joined = steps.where("far").drop("value").join(model.rest.select("hash", "value"), "hash")
    found = (steps.where("not far").select("window", "step", "value").unionByName(joined.select("window", "step", "value"))
             .groupBy("window").agg(F.array_sort(F.collect_list(F.struct("step", "value"))).alias("steps"))
             .withColumn("last", F.expr("filter(steps, s -> s.step % 2 = 0)[0]"))
             .select("window", F.expr("aggregate(filter(steps, s -> s.step % 2 = 1 and s.step < last.step), last.value, (t, s) -> t + s.value)").alias("value")))
    far = windows.join(found, "window").groupBy("__text").agg(F.sum(F.col("share") * F.col("value")).alias("__far"))
    return (near.withColumn("__text", F.xxhash64(text)).join(far, "__text", "left")
            .withColumn("log_perplexity", F.col("log_perplexity") - F.coalesce("__far", F.lit(0.0))).select(*near.columns))


def language_limits(measured: DataFrame) -> DataFrame:
    """Highest accepted log-perplexity per language, and over all languages in the row with lang null.

    ``measured`` holds trusted texts (lang, log_perplexity). One row per language, so the result is small.
    """
    high, middle = (F.percentile_approx("log_perplexity", q, 10_000) for q in (HIGH, 0.5))
    limit = (high + SPREAD * (high - middle)).alias("limit")
    return (measured.where("lang is not null").groupBy("lang").agg(limit, F.count(F.lit(1)).alias("texts"))
            .unionByName(measured.agg(limit, F.count(F.lit(1)).alias("texts")).withColumn("lang", F.lit(None).cast("string"))))


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add log_perplexity, limit and kept to every row of ``docs`` (doc_id, text, lang, ...).

    ``labels`` (doc_id, quality) marks trusted texts with 1. All of them make the model that rates the
    documents, and all of them set the limits: each half, by a hash of doc_id, is measured by a model of
    the other half. A language with fewer than 20 trusted texts, or less than one in ``LANGUAGES`` of them,
    uses the limit of all languages together. Empty and null texts are not kept. Without trusted texts every other
    document is kept, since there is nothing to compare with.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    texts = docs.select("doc_id", "text", "lang").where("length(text) > 0")
    trusted = with_labels(texts, good)
    halves = [trusted.where(F.expr("pmod(xxhash64(doc_id, 'limit'), 2)") == i) for i in (0, 1)]
    first, second = (fit(half) for half in halves)
    measured = with_perplexity(halves[0], second).unionByName(with_perplexity(halves[1], first))
    # It is 0 if the other half has no texts to compare with. The limits read it twice.
    measured = checkpointed(measured.select("doc_id", "lang", "log_perplexity").where("log_perplexity > 0"))
    model = together(first, second)
    limits = checkpointed(language_limits(measured))
    overall = limits.where("lang is null").select(F.col("limit").alias("__any"), F.col("texts").alias("__texts"))
    own = (limits.where("lang is not null and texts >= 20").crossJoin(F.broadcast(overall))
           .where(F.col("texts") * LANGUAGES >= F.col("__texts")).select(F.col("lang").alias("__lang"), F.col("limit").alias("__own")))
    # At most LANGUAGES rows, so the texts stay where they are.
    rated = with_perplexity(docs.drop("log_perplexity", "limit", "kept"), model)
    rated = (rated.join(F.broadcast(own), F.col("lang") == F.col("__lang"), "left").drop("__lang")
             .crossJoin(F.broadcast(overall.drop("__texts"))))
    limit = F.coalesce("__own", "__any")
    return (rated.withColumn("limit", limit)
            .withColumn("kept", F.coalesce(F.length("text") > 0, F.lit(False)) & F.coalesce(F.col("log_perplexity") <= limit, F.lit(True)))
            .drop("__own", "__any").select(*[c for c in docs.columns if c not in ("log_perplexity", "limit", "kept")],
                                           "log_perplexity", "limit", "kept"))
