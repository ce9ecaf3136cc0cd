"""Daily tallies in the fact layout: (metric, category, period_type, period_start, org_unit_id, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.config import DAY, DEFAULT_CATEGORY

FACT_COLS = ("metric", "category", "period_type", "period_start", "org_unit_id", "value")


def _as_col(c: Column | str | int) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def daily_tally(df: DataFrame, metric: Column | str, day: str = "day", unit: str = "org_unit_id",
                category: Column | str | None = None, weight: Column | None = None) -> DataFrame:
    """Count rows (or sum ``weight``) per metric, category, unit and day; no zero rows.

    ``metric`` and ``category`` may be literal names or columns; rows where either is null are
    dropped. Aggregation is partial on the map side, so a hot unit or day never reaches one task
    unaggregated.
    """
    keyed = df.select(
        _as_col(metric).alias("metric"),
        _as_col(DEFAULT_CATEGORY if category is None else category).alias("category"),
        F.col(day).alias("period_start"),
        F.col(unit).alias("org_unit_id"),
        (F.lit(1) if weight is None else weight).cast("bigint").alias("__w"),
    )
    out = (keyed.filter(F.col("metric").isNotNull() & F.col("category").isNotNull())
           .groupBy("metric", "category", "period_start", "org_unit_id")
           .agg(F.sum("__w").alias("value"))
           .filter(F.col("value") > 0))
    return out.select("metric", "category", F.lit(DAY).alias("period_type"), "period_start",
                      "org_unit_id", F.col("value").cast("bigint").alias("value"))


def stack(*tallies: DataFrame) -> DataFrame:
    """Append several tallies into one (``unionByName``)."""
    out = tallies[0]
    for t in tallies[1:]:
        out = out.unionByName(t)
    return out
