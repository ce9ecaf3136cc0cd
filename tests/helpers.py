"""Building small tables inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carewatch.sources.tables import SCHEMAS, Tables


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark: SparkSession, **named_rows) -> Tables:
    """Tables backed by rows built in the test (every table not given is empty)."""
    t = Tables(spark, "/nonexistent-location")
    for name in SCHEMAS:
        t.override(name, frame(spark, name, named_rows.get(name, [])))
    return t


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
