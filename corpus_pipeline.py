"""From raw documents to packed training sequences.

Stages: drop documents of low quality, keep one of every group of near duplicates, mask personal data,
mix the sources to their target weights, and pack the result into sequences. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carewatch.llm import mixing, packing, pii, quality, simhash
from carewatch.session import remove_scratch, scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under trusted text is within their language's limit."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return quality.rate_quality(docs, labels).where("kept").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints are linked."""
    return simhash.one_per_group(docs, shingle=4, distance=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by marks."""
    return pii.mask_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.read_encoder(), keep_ids=True)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    read = None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if read:
            remove_scratch(spark, read)
        read = path
    return docs
