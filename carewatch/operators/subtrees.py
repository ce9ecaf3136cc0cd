"""Subtree sums without copying facts to ancestors.

Units are numbered so that every subtree is one interval of numbers. With running totals over that
order, the sum of a subtree is the total at its last unit less the total before its first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators.hierarchy import ancestors, org_paths
from carewatch.operators.ordering import number_rows

BLOCK = 1 << 16


def number_subtrees(org_units: DataFrame) -> DataFrame:
    """(org_unit_id, first, last): the unit is number ``first``, it and its descendants are ``first..last``.

    A unit whose parent is not in the table starts a tree of its own. Units on a cycle of parent links
    have no place in a tree; each of them is an interval of one.
    """
    known = org_units.select(F.col("org_unit_id").alias("__parent")).distinct()
    units = (org_units.select("org_unit_id", "parent_id").join(known, F.col("parent_id") == F.col("__parent"), "left")
             .select("org_unit_id", F.col("__parent").alias("parent_id")))
    paths = org_paths(units).select("org_unit_id", F.coalesce("path", F.array("org_unit_id")).alias("path"))
    sizes = ancestors(paths).groupBy(F.col("ancestor_id").alias("org_unit_id")).agg(F.count(F.lit(1)).alias("size"))
    # A path sorts right before the paths that extend it, which puts every subtree in one piece.
    return (number_rows(paths, ["path"], name="first").join(sizes, "org_unit_id")
            .select("org_unit_id", "first", (F.col("first") + F.col("size") - 1).alias("last")))


def running_totals(df: DataFrame, group: list[str], order: str, columns: list[str], block: int = BLOCK) -> DataFrame:
    """Add ``<column>_upto`` per column: its sum over the group's rows up to this one, by the whole number ``order``.

    The order is cut into blocks. Each block is summed on its own and gets the total of the earlier
    blocks, so no task holds more than ``block`` numbers of a group.
    """
    rows = df.withColumn("__block", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(*group, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = rows.groupBy(*group, "__block").agg(*[F.sum(c).alias(f"__{c}") for c in columns])
    earlier = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*group, "__block", *[F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}") for c in columns])
    return (rows.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in columns}).join(before, [*group, "__block"])
            .select(*df.columns, *[(F.col(f"{c}_upto") + F.col(f"__{c}")).alias(f"{c}_upto") for c in columns]))


def subtree_totals(df: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over each row's subtree.

    ``df`` has one row per group and numbered unit (``first``, ``last``), without gaps.
    """
    totals = running_totals(df, group, "first", columns)
    ends = totals.select(*group, F.col("first").alias("last"), *[F.col(f"{c}_upto").alias(f"__{c}") for c in columns])
    kept = [c for c in df.columns if c not in columns]
    return (totals.join(ends, [*group, "last"])
            .select(*kept, *[(F.col(f"__{c}") - F.col(f"{c}_upto") + F.col(c)).alias(c) for c in columns]))
