"""Exact medians of any number of values per group, without holding a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(counts: DataFrame, keys: Sequence[str], value: str, widths: Sequence[int]) -> DataFrame:
    """``median`` per ``keys`` of whole numbers, each given once with its count ``n``; keys are never null.

    The two middle ranks are sought in buckets of the first of ``widths``, then in narrower ones within
    the buckets found (the last width is 1). So a task orders the buckets of one group, never its values.
    For an even number of values the median is the mean of the middle two. ``counts`` is read once per width
    and once more, so pass a stored table.
    """
    total = F.sum("n")
    ranks = F.array_distinct(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1))
    sought = counts.groupBy(*keys).agg(ranks.alias("ranks")).select(*keys, F.explode("ranks").alias("middle"))
    sought = sought.select(*keys, "middle", F.col("middle").alias("rank"), F.lit(None).cast("bigint").alias("found"))
    wider = None
    for width in widths:
        near = counts.join(sought, list(keys))
        if wider:
            near = near.where(F.floor(F.col(value) / wider) == F.col("found"))
        buckets = near.groupBy(*keys, "middle", "rank", F.floor(F.col(value) / width).alias("bucket")).agg(F.sum("n").alias("n"))
        up_to = F.sum("n").over(Window.partitionBy(*keys, "middle").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
        sought = (buckets.withColumn("before", up_to - F.col("n"))
                  .where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n")))
                  .select(*keys, "middle", (F.col("rank") - F.col("before")).alias("rank"), F.col("bucket").alias("found")))
        wider = width
    return sought.groupBy(*keys).agg(F.avg("found").alias("median"))
