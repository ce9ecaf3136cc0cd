"""Ordering operators that stay distributed.

A global ``row_number()`` window moves every row into one task. ``number_rows`` instead range
partitions the rows on the ordering, numbers each partition locally and adds the number of rows in
all earlier partitions; only one count per partition reaches the driver's plan as a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.session import checkpoint_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Number rows from 1 in ``order`` (which must be a total order, e.g. end with a unique id).

    The range-partitioned rows are checkpointed to the shared checkpoint folder, so the local
    numbers and the per-partition counts come from the same partitioning even after a lost executor.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *cols)
              .withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*cols)))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), "__part", "inner")
            .withColumn(name, (F.col("__local") + F.col("__offset")).cast("bigint"))
            .drop("__part", "__local", "__offset"))


def combine_rows(*parts: DataFrame) -> DataFrame:
    """Merge single-row aggregates with disjoint columns into one row (no join needed)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.groupBy().agg(*[F.max(c).alias(c) for c in out.columns])
