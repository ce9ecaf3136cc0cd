"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from carewatch.llm import quality


def test_quality_stage_learns_from_all_trusted_texts(spark, tmp_path, monkeypatch):
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"), F.lit("en").alias("lang"))
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    seen, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda trusted: seen.append(trusted.count()) or fit(trusted.limit(10)))
    assert corpus_pipeline.good_quality(spark, docs, str(tmp_path)).columns == docs.columns
    assert seen == [docs.where(f"pmod(xxhash64(doc_id, 'limit'), 2) = {i}").count() for i in (0, 1)] and sum(seen) == docs.count()
