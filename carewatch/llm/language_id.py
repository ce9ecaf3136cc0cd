"""Language identification with string kernels.

A text is the set of its short character n-grams (lengths 1 to 4, hashed), and the kernel of two
texts is the cosine of their sets. Landmark texts stand for the whole kernel matrix (Nyström), and
one-versus-rest ridge regression on them gives one weight per landmark and language. Scoring a batch
is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.llm.ngrams import text_blocks

FEATURES = 1 << 13
LONGEST = 4
LANDMARKS = 256          # texts that span the kernel
TRAINING_TEXTS = 4_000   # at most this many labelled texts, spread over the languages, are fitted
RIDGE = 1e-2
NO_LANGUAGE = "und"
_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)] + [True])


def gram_sets(texts: list[str]) -> np.ndarray:
    """One row per text: which hashed n-grams occur in it, scaled to length one. Digits and signs are skipped."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    small = [t.lower() for t in texts]
    pad = " " * (LONGEST - 1)  # so that no n-gram spans two texts
    codes = np.frombuffer("".join([pad + t + " " for t in small]).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_LETTERS[np.minimum(codes, len(_LETTERS) - 1)], codes, np.uint32(32)).astype(np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32) * FEATURES, [len(t) + LONGEST for t in small])
    values, hashes, flat = codes * np.uint32(0x9E3779B1), np.zeros(len(codes), np.uint32), out.reshape(-1)
    for _ in range(LONGEST):
        hashes[1:] = hashes[:-1] * np.uint32(0x01000193)
        hashes += values
        flat[rows + ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(19)).astype(np.int32)] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    """Landmark sets and the regression weights of every language."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        sets = np.concatenate([gram_sets(texts[a:b]) for a, b in text_blocks(texts)]) if texts else np.zeros((0, FEATURES), np.float32)
        self.landmarks = sets[:LANDMARKS]
        kernel = (sets @ self.landmarks.T).astype(np.float64)
        among = kernel[:len(self.landmarks)]
        goals = np.where(np.array(languages)[:, None] == np.array(self.languages)[None, :], 1.0, -1.0) if texts else np.zeros((0, 0))
        # Ridge regression in the space the landmarks span; every language weighs the same.
        weight = 1 / np.maximum((goals > 0).sum(axis=0), 1)
        own = (goals > 0) @ weight if texts else np.zeros(0)
        self.weights = np.linalg.solve(kernel.T @ (kernel * own[:, None]) + RIDGE * among + 1e-9 * np.eye(len(among)),
                                       kernel.T @ (goals * own[:, None])) if texts else np.zeros((0, 0))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0..1) of each text; texts without letters are ``NO_LANGUAGE`` with 0."""
        names, scores = [], np.zeros(len(texts))
        for a, b in text_blocks(texts):
            some = texts[a:b]
            if not self.languages:
                names += [NO_LANGUAGE] * len(some)
                continue
            values = (gram_sets(some) @ self.landmarks.T) @ self.weights
            best = values.argmax(axis=1)
            share = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
            sure = 1 / share.sum(axis=1)
            for i, text in enumerate(some):
                known = any(map(str.isalpha, text))
                names.append(self.languages[best[i]] if known else NO_LANGUAGE)
                scores[a + i] = sure[i] if known else 0.0
        return names, scores


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on rows (doc_id, text, lang) with a language.

    At most ``TRAINING_TEXTS`` texts are used, the same number of each language where there are enough,
    chosen by a hash of doc_id. The ids are chosen first, so only chosen texts are gathered.
    """
    rows = labelled.where("lang is not null and length(text) > 0")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(1_000).collect()}
    each = max(1, TRAINING_TEXTS // max(len(sizes), 1))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    share = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, each / n)]), F.col("lang")), F.lit(0.0)) if sizes else F.lit(0.0)
    chosen = (rows.select("text", "lang", F.xxhash64("doc_id", F.lit("order")).alias("h")).where(place < share)
              .orderBy("h", "text").limit(TRAINING_TEXTS).select("text", "lang").toArrow().to_pandas())
    return LanguageModel(chosen["text"].tolist(), chosen["lang"].tolist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``. Whole texts are read; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            names, scores = shared.value.predict([t if isinstance(t, str) else "" for t in series])
            yield pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": scores})

    return (docs.drop("lang_pred", "score").withColumn("__p", predicted("text"))
            .withColumn("lang_pred", F.col("__p.lang")).withColumn("score", F.col("__p.score")).drop("__p"))
