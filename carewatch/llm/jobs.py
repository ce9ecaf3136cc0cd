"""The text operators applied to a folder of corpus tables, each as a function of (session, folder).

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), pages (page_id, url,
html) and embeddings (vec_id, embedding), one <table>.parquet each. Models learn from documents whose
CRC-32 of the written doc_id is not a multiple of five; the others are held out to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.llm import alignment, benchmarks, embeddings, fingerprints, language_id, main_text, mixing, packing, pii, quality, simhash, toxicity


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score and class of every document."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    model = toxicity.fit(toxicity.labelled_texts(docs.where(~held_out()), _table(spark, location, "labels")))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, location, "documents"), shingle=4, distance=4)


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the plain patterns' spans, and all spans."""
    found = pii.find_personal_data(_table(spark, location, "documents").select("doc_id", "text"))
    base = F.filter("findings", lambda s: s["kind"].isin(*pii.BASE))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.BASE]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Place of every piece of every tokenised document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, location, "documents"), packing.read_encoder())


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out()))
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Perplexity of every document under trusted text, its language's limit, and whether it is kept."""
    rated = quality.rate_quality(_table(spark, location, "documents").select("doc_id", "text", "lang"), _table(spark, location, "labels"))
    return rated.select("doc_id", "lang", F.exp("log_perplexity").alias("perplexity"), F.exp("limit").alias("limit"), "kept")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page."""
    return (main_text.extract_main_text(_table(spark, location, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Links of every embedding to others with a cosine of at least 0.9."""
    return embeddings.near_duplicate_vectors(_table(spark, location, "embeddings"), least=0.9)


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix with target weights per source takes."""
    return mixing.mixture_report(_table(spark, location, "documents"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items."""
    found = benchmarks.find_passages(_table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    aligned = alignment.stored(alignment.align_tokens(_table(spark, location, "documents"), alignment.read_aligner()))
    return alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                 F.col("groups_key").alias("groups_sha256"))
