"""The fact store: stored metric values as Parquet partitioned by the month of ``period_start``.

Parquet tables accept no row-level MERGE, so a merge is staged: the affected months of the store
are joined with the new tally, the result is written to a staging folder under the shared
checkpoint folder, the audit is taken from the staged rows, and only months holding an inserted or
changed row are then replaced in the store (dynamic partition overwrite; other months are not
touched). A rerun with the same tally changes no month and writes nothing. Jobs that remove whole
series (purge, backfill) write a new store version to a caller-given path instead, so months that
end up empty simply do not exist there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carewatch.functions.values import NUMBER, stored_number
from carewatch.session import checkpoint_dir, path_exists, remove_scratch, scratch_path
from carewatch.sources.tables import SCHEMAS, STORE_KEY

MONTH_COL = "period_month"
STORE_COLS = [f.name for f in SCHEMAS["metric_values"].fields]
STORE_SCHEMA = T.StructType(list(SCHEMAS["metric_values"].fields) + [T.StructField(MONTH_COL, T.DateType())])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COL, F.trunc("period_start", "month"))


def _by_month(df: DataFrame) -> DataFrame:
    """Rows range-partitioned by month, then series, unit and day, for a partitioned write.

    Range bounds come from a sample, so a month holding a large share of the facts is split over
    several tasks (a few files in its folder) instead of landing whole in one task, while small
    months still share one task and one file.
    """
    return df.repartitionByRange(MONTH_COL, "metric", "org_unit_id", "period_start")


def write_store(df: DataFrame, path: str) -> None:
    """Write store rows (one per key) to a new store at ``path``; fails if ``path`` exists."""
    (_by_month(_with_month(df.select(*STORE_COLS)))
     .write.mode("errorifexists").partitionBy(MONTH_COL).parquet(path))


def read_store(spark: SparkSession, path: str, months: list[dt.date] | None = None) -> DataFrame:
    """Store rows, optionally only of some months (pruned to those partitions)."""
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    if months is not None:
        df = df.filter(F.col(MONTH_COL).isin(months))
    return df.select(*STORE_COLS)


def init_store(source: DataFrame, path: str) -> str:
    """Create a store at ``path`` from extracted facts; exact repeats are written once."""
    write_store(source.dropDuplicates(list(STORE_KEY)), path)
    return path


def value_text(value: Column) -> Column:
    """A count or measure as stored text: whole numbers without decimals, others as decimals."""
    whole = value == F.floor(value)
    return F.when(whole, F.floor(value).cast("bigint").cast("string")).otherwise(value.cast("double").cast("string"))


def classify(existing: DataFrame, tally: DataFrame, run_ts: dt.datetime, stored_by: str) -> DataFrame:
    """Full outer join of stored rows and tally rows on the key, with a ``status`` per row.

    ``inserted``: tally only; ``changed``: both, stored value not equal to the count (text that is
    not a number counts as changed); ``matched``: both and equal; ``untouched``: stored only. Rows
    with a count take it as value; their other columns stay, new rows get the run's stamps.
    """
    key = list(STORE_KEY)
    old = existing.dropDuplicates(key).select(*key, *[F.col(c).alias(f"old_{c}") for c in STORE_COLS if c not in key],
                                              F.lit(True).alias("__old"))
    new = tally.select(*key, F.col("value").alias("count"), F.lit(True).alias("__new"))
    j = old.join(new, key, "full_outer")
    has_old = F.col("__old").isNotNull()
    has_new = F.col("__new").isNotNull()
    same = stored_number("old_value") == F.col("count").cast(NUMBER)
    status = (F.when(~has_old, F.lit("inserted")).when(~has_new, F.lit("untouched"))
              .when(F.coalesce(same, F.lit(False)), F.lit("matched")).otherwise(F.lit("changed")))
    run_day = run_ts.date()
    return j.select(
        *key,
        F.when(has_new, value_text(F.col("count"))).otherwise(F.col("old_value")).alias("value"),
        F.when(has_old, F.col("old_stored_by")).otherwise(F.lit(stored_by)).alias("stored_by"),
        F.when(has_old, F.col("old_created")).otherwise(F.lit(run_day)).alias("created"),
        F.when(has_old, F.col("old_last_updated")).otherwise(F.lit(run_ts).cast("timestamp_ntz")).alias("last_updated"),
        F.when(has_old, F.col("old_followup")).otherwise(F.lit(False)).alias("followup"),
        F.when(has_old, F.col("old_deleted")).otherwise(F.lit(False)).alias("deleted"),
        status.alias("status"),
        (has_old & has_new & ~F.col("old_value").eqNullSafe(value_text(F.col("count")))).alias("rewritten"))


def audit(classified: DataFrame, series: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per series: tally rows inserted, matched (changed or not) and changed; series without rows give zeros."""
    counts = classified.groupBy("metric", "category").agg(
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status").isin("matched", "changed")).alias("matched"),
        F.count_if(F.col("status") == "changed").alias("changed"))
    return series.select("metric", "category").distinct().join(counts, ["metric", "category"], "full_outer").select(
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"), "metric", "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "matched", "changed")])


def merge(spark: SparkSession, path: str, tally: DataFrame, series: DataFrame, run_ts: dt.datetime,
          stored_by: str = "refresh") -> DataFrame:
    """Merge a tally into the store at ``path`` (created by the first merge) and return the audit.

    The audit is materialised before the store is written.

    ``series`` lists the (metric, category) pairs the tally covers, for zero rows in the audit.
    """
    checkpoint_dir(spark)
    staged_tally = tally.checkpoint(eager=True)
    months = [r[0] for r in staged_tally.select(F.trunc("period_start", "month")).distinct().collect()]
    if path_exists(spark, path):
        existing = read_store(spark, path, months)
    else:
        existing = spark.createDataFrame([], SCHEMAS["metric_values"])
    staging = scratch_path(spark, "merge")
    # Not split by month: every task holds keys of all months and would write a file for each.
    _with_month(classify(existing, staged_tally, run_ts, stored_by)).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    result = audit(staged.filter(F.col("status") != "untouched"), series, run_ts).checkpoint(eager=True)
    changed_months = [r[0] for r in staged.filter((F.col("status") == "inserted") | F.col("rewritten"))
                      .select(MONTH_COL).distinct().collect()]
    if changed_months:
        (_by_month(staged.filter(F.col(MONTH_COL).isin(changed_months)).select(*STORE_COLS, MONTH_COL))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_COL).parquet(path))
    remove_scratch(spark, staging)
    return result


def replace_series(store: DataFrame, tally: DataFrame, metrics: list[str], run_ts: dt.datetime,
                   stored_by: str = "refresh") -> DataFrame:
    """The store with the daily rows of the listed series replaced by the tally: counted keys keep their
    other columns, stored days without a count are dropped, everything else is untouched."""
    mine = F.coalesce(F.col("metric").isin(metrics) & (F.col("period_type") == "day"), F.lit(False))
    others = store.filter(~mine)
    merged = classify(store.filter(mine), tally, run_ts, stored_by).filter(F.col("status") != "untouched")
    return others.select(*STORE_COLS).unionByName(merged.select(*STORE_COLS))


def remove_series(store: DataFrame, metrics: DataFrame) -> DataFrame:
    """Store rows whose metric is not listed (a small list of series names)."""
    return store.join(F.broadcast(metrics.select("metric").distinct()), "metric", "left_anti").select(*STORE_COLS)

