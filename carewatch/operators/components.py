"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.session import checkpoint_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps don't compute them again.

    Nothing reads the shuffle files behind them after that, so they are removed at once. Otherwise those of
    all steps pile up on the executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for queries made from now on
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def links_by_key(holders: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Links (a, b) that tie together all members holding an equal key.

    Every member is linked to the smallest member with its key, never to all others, so a key held by
    thousands adds thousands of links, not millions. Keys held by one member add none.
    """
    shared = (holders.groupBy(*keys).agg(F.min(member).alias("b"), F.max(member).alias("__most"))
              .where(F.col("b") < F.col("__most")).drop("__most"))
    return (holders.select(*keys, F.col(member).alias("a")).join(shared, keys)
            .where("a <> b").select("a", "b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component) from links (a, b).

    Each round points the larger neighbours of every node, then the smaller ones, at the smallest
    node around it. The number of links never grows, and rounds grow with the logarithm of the
    longest chain. Nodes without links do not appear. Every round is checkpointed.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = checkpointed(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(parent, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(parent.select("u", F.col("m").alias("v"))).distinct())
        edges = checkpointed(small)
        roles = (edges.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("root"))
                 .unionByName(edges.select(F.col("v").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("root")))
                 .groupBy("n").agg(F.sum("child").alias("parents"), F.max("root").alias("root")))
        if roles.where("parents > 1 or (parents = 1 and root = 1)").isEmpty():
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
