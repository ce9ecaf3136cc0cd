"""Ingest of the raw platform extracts into canonical tables.

Each table is read with its declared schema. Exact repeated rows are written once. A row whose
key appears with different values breaks the table's key: every row of that key goes to the
quarantine table (with the table's name) and none to the canonical table. Nulls, orphans and
invalid text are kept for the jobs that report on them. Output goes to a new folder per run, so a
rerun on the same input writes the same tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.sources.tables import SCHEMAS, read_table

# Tables whose key must identify one row, and that key.
CHECKED_KEYS = {
    "program_events": ("event_id",),
    "event_values": ("event_id", "field"),
    "person_attributes": ("entity_id", "attribute"),
    "metric_values": ("metric", "category", "period_type", "period_start", "org_unit_id"),
}

INGESTED = ("org_units", "persons", "person_attributes", "enrollments", "program_events", "event_values",
            "metric_values")


def split_table(df: DataFrame, key: tuple[str, ...] | None) -> tuple[DataFrame, DataFrame]:
    """(kept distinct rows, quarantined distinct rows) of one table, each with ``__copies``.

    With a key, rows are grouped by the key alone, keeping the lowest and highest whole row and
    the number of rows: equal bounds mean every row of the key is a copy of one row, which is
    kept. The aggregation is partial on the map side, so copies of a hot key are folded before the
    shuffle, and the table is shuffled once. Keys with two or more versions are few; only their
    rows are re-read (a semi join) and counted per distinct row for the quarantine. A row with a
    null in its key shares that key with no other row, so such rows are de-duplicated as whole
    rows and kept.
    """
    cols = df.columns
    if key is None:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")), None
    key = list(key)
    rest = [c for c in cols if c not in key]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    loose = df.filter(null_key).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    row = F.struct(*rest)
    per_key = (df.filter(~null_key).groupBy(*key)
               .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"), F.count(F.lit(1)).alias("__copies")))
    one_version = F.col("__lo").eqNullSafe(F.col("__hi"))
    kept = (per_key.filter(one_version).select(*key, "__lo.*", "__copies")
            .select(*cols, "__copies").unionByName(loose))
    broken = per_key.filter(~one_version).select(*key)
    quarantined = (df.join(broken, key, "left_semi")
                   .groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")))
    return kept, quarantined


def ingest(spark: SparkSession, location: str, out: str, tables=INGESTED) -> DataFrame:
    """Read, validate and write each table under ``out`` (a new folder); return the counts per table.

    ``out/<table>`` holds the canonical rows, ``out/quarantine`` the rejected rows of every table
    as JSON text with the table name.
    """
    reports = []
    for name in tables:
        raw = read_table(spark, location, name)
        kept, quarantined = split_table(raw, CHECKED_KEYS.get(name))
        kept.drop("__copies").write.mode("errorifexists").parquet(os.path.join(out, name))
        if quarantined is None:
            quarantined = raw.limit(0).withColumn("__copies", F.lit(0))
        rejected = quarantined.select(
            F.lit(name).alias("table"), F.to_json(F.struct(*[F.col(c) for c in SCHEMAS[name].fieldNames()])).alias("row"),
            F.col("__copies").cast("bigint").alias("copies"))
        rejected.write.mode("append").parquet(os.path.join(out, "quarantine"))
        reports.append(_counts(spark, name, raw, os.path.join(out, name), os.path.join(out, "quarantine")))
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def _counts(spark: SparkSession, name: str, raw: DataFrame, kept_path: str, quarantine_path: str) -> DataFrame:
    read = raw.groupBy().agg(F.count(F.lit(1)).alias("rows_read"))
    kept = spark.read.parquet(kept_path).groupBy().agg(F.count(F.lit(1)).alias("rows_kept"))
    q = (spark.read.parquet(quarantine_path).filter(F.col("table") == name)
         .groupBy().agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_quarantined")))
    parts = read.unionByName(kept, allowMissingColumns=True).unionByName(q, allowMissingColumns=True)
    return parts.groupBy().agg(*[F.max(c).cast("bigint").alias(c) for c in ("rows_read", "rows_kept", "rows_quarantined")]) \
        .select(F.lit(name).alias("table"), "rows_read", "rows_kept", "rows_quarantined")
