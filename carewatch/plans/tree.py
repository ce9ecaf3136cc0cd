"""The org tree as a dimension, built once per extract location and Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carewatch.operators.hierarchy import org_paths
from carewatch.sources.tables import Tables


def unit_paths(t: Tables) -> DataFrame:
    """Depth, root-to-unit path and l1..l5 of every unit."""
    return t.derived("paths", lambda tt: org_paths(tt.org_units))


def tree_of(t: Tables) -> DataFrame:
    """Paths with each unit's name, parent and unallocated flag: the working dimension of the reports."""
    def build(tt: Tables) -> DataFrame:
        attrs = tt.org_units.select("org_unit_id", "name", "parent_id", "is_unallocated").dropDuplicates(["org_unit_id"])
        return unit_paths(tt).join(attrs, "org_unit_id", "inner")
    return t.derived("tree", build)
