"""Cross-tabulation, period lists and display helpers shared by the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.dates import add_months

AGGREGATES = {"avg": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def pivot_table(df: DataFrame, rows: list[str], key: str, values: Iterable, value: str, agg: str = "avg") -> DataFrame:
    """One row per ``rows`` combination and one column per listed ``key`` value, holding ``agg(value)``.

    The key values are listed, so Spark needs no extra pass to find them; a cell without rows is null.
    """
    return df.groupBy(*rows).pivot(key, list(values)).agg(AGGREGATES[agg](value))


def in_periods(day: Column | str, periods: Iterable[str]) -> Column:
    """Whether a date or timestamp falls in any of the listed ``yyyy`` or ``yyyyMM`` periods.

    Each period is a range of the column itself, so the condition can reach a Parquet scan.
    """
    c = F.col(day) if isinstance(day, str) else day
    cond = F.lit(False)
    for period in periods:
        if len(period) not in (4, 6):
            raise ValueError(f"period {period!r} is neither yyyy nor yyyyMM")
        first = dt.date(int(period[:4]), int(period[4:] or 1), 1)
        cond = cond | ((c >= F.lit(first)) & (c < F.lit(add_months(first, 12 if len(period) == 4 else 1))))
    return cond


def mark_group_starts(df: DataFrame, group: list[str], order: list[str], name: str = "group_start") -> DataFrame:
    """Flag the first row of each group in ``order`` (the row that shows the group's label)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w) == 1)


def clean_label(label: Column | str, replacements: dict[str, str] | None = None) -> Column:
    """A display label: a midnight time suffix removed and listed phrases shortened."""
    c = F.col(label) if isinstance(label, str) else label
    out = F.regexp_replace(c, r" 00:00:00(\.0)?$", "")
    for old, new in (replacements or {}).items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out
