"""Operators over the org-unit tree, which arrives as parent links only.

Depth is the position in the parent chain (root 1: country, 2 province, 3 district, 4
sub-district, 5 facility), whatever a unit's own labels say. The tree is a dimension: facts are
summed per unit first and only those per-unit sums are spread to ancestors, so the root never
becomes a hot key and the spread rows grow with units, not with events.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.session import checkpoint_dir

MAX_LEVELS = 5


def org_paths(org_units: DataFrame, steps_per_pass: int = 8) -> DataFrame:
    """Depth, root-to-unit path and ``l1``..``l5`` for every unit, rebuilt from parent links.

    Every unit carries the chain walked so far (``up``, itself first) and a cursor on the next
    parent. One step looks the cursor up in the unit table: the chain grows by one unit, or the
    unit stops at the root (no parent), at a parent missing from the table, or at a unit already
    on its chain. Units whose chain never reaches the root get null depth, path and levels.

    Steps are chained lazily, ``steps_per_pass`` of them in one plan (a linear series of lookups
    into the small unit table, each planned as a broadcast or a shuffled join by its measured
    size); the state is then checkpointed to the shared checkpoint folder, and another pass runs
    only while some chain is still open. A tree of the usual five levels takes one pass.
    """
    spark = org_units.sparkSession
    units = org_units.select("org_unit_id", "parent_id").dropDuplicates(["org_unit_id"])
    parents = units.select(F.col("org_unit_id").alias("__pid"), F.col("parent_id").alias("__next"))
    state = units.select("org_unit_id", F.array("org_unit_id").alias("up"), F.col("parent_id").alias("cursor"),
                         F.lit(False).alias("broken"))
    checkpoint_dir(spark)
    while True:
        for _ in range(steps_per_pass):
            state = _walk_up(state, parents)
        state = state.checkpoint(eager=True)
        if state.filter(F.col("cursor").isNotNull() & ~F.col("broken")).limit(1).count() == 0:
            break
    reached = F.col("cursor").isNull() & ~F.col("broken")
    path = F.when(reached, F.reverse("up"))
    depth = F.size(path)
    return state.select(
        "org_unit_id",
        F.when(reached, depth).cast("int").alias("depth"),
        path.alias("path"),
        *[F.when(reached & (depth >= i), F.element_at(path, i)).alias(f"l{i}") for i in range(1, MAX_LEVELS + 1)],
    )


def _walk_up(state: DataFrame, parents: DataFrame) -> DataFrame:
    """One step of every open chain: append the cursor and move it to its parent, or mark it broken."""
    stepped = state.join(parents, state["cursor"] == parents["__pid"], "left")
    open_chain = F.col("cursor").isNotNull() & ~F.col("broken")
    # Missing parent or a unit met twice: the chain never reaches the root.
    breaks = open_chain & (F.col("__pid").isNull() | F.array_contains("up", F.col("cursor")))
    moves = open_chain & ~breaks
    return stepped.select(
        "org_unit_id",
        F.when(moves, F.concat("up", F.array("cursor"))).otherwise(F.col("up")).alias("up"),
        F.when(moves, F.col("__next")).otherwise(F.col("cursor")).alias("cursor"),
        (F.col("broken") | breaks).alias("broken"),
    )


def ancestors(paths: DataFrame) -> DataFrame:
    """One row per unit and each unit on its path (itself included): ``ancestor_id``, ``ancestor_depth``."""
    return (paths.filter(F.col("path").isNotNull())
            .select("org_unit_id", F.posexplode("path").alias("pos", "ancestor_id"))
            .select("org_unit_id", "ancestor_id", (F.col("pos") + 1).cast("int").alias("ancestor_depth")))


def rollup(facts: DataFrame, paths: DataFrame, keys: Iterable[str], sums: dict[str, Column],
           unit: str = "org_unit_id") -> DataFrame:
    """Sum facts over each unit and all of its descendants.

    ``facts`` carries ``unit``, the grouping ``keys`` and the inputs of ``sums`` (name -> expression).
    Facts are first summed per unit and key (map-side partial aggregation), then each per-unit sum
    is credited to every unit on its path. Returns ``ancestor_id`` as ``org_unit_id``, the keys,
    the sums and ``rows`` (the number of fact rows behind each total). Facts on units outside the
    tree reach no ancestor.
    """
    keys = list(keys)
    per_unit = (facts.groupBy(F.col(unit).alias("__unit"), *keys)
                .agg(*[expr.alias(name) for name, expr in sums.items()], F.count(F.lit(1)).alias("rows")))
    spread = per_unit.join(ancestors(paths).withColumnRenamed("org_unit_id", "__unit"), "__unit", "inner")
    return (spread.groupBy(F.col("ancestor_id").alias("org_unit_id"), *keys)
            .agg(*[F.sum(name).alias(name) for name in sums], F.sum("rows").alias("rows")))
