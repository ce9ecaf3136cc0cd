"""Operators over the event log and its name/value side tables.

Repeated exports of one event are exact copies, so an event is identified by ``event_id`` alone.
Filters are applied before de-duplication so they reach the Parquet scan, and only the columns a
job needs are carried into the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions.dates import day_of, in_window

EVENT_COLS = ("event_id", "enrollment_id", "stage", "org_unit_id", "event_ts")


def distinct_events(events: DataFrame, stages: Iterable[str] | None = None,
                    start: dt.date | None = None, end: dt.date | None = None,
                    cols: Iterable[str] = EVENT_COLS, require_time: bool = False,
                    unique: bool = False) -> DataFrame:
    """One row per event of the given stages, optionally within ``start <= event_ts < end``.

    With a bound, or ``require_time``, events without a time are dropped. Adds ``day``. Copies of
    an event are identical, so filtering before de-duplication gives the same rows and lets the
    filters reach the scan. ``unique`` says the input holds each event once already.
    """
    df = events
    if stages is not None:
        df = df.filter(F.col("stage").isin(list(stages)))
    if start is not None or end is not None or require_time:
        df = df.filter(in_window("event_ts", start, end))
    df = df.select(*cols)
    if not unique:
        df = df.dropDuplicates(["event_id"])
    if "event_ts" in cols:
        df = df.withColumn("day", day_of("event_ts"))
    return df


def with_enrollment(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Keep events whose enrollment exists (a semi-join: no columns added, no fan-out)."""
    return events.join(enrollments.select("enrollment_id"), "enrollment_id", "left_semi")


def with_person(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Attach the enrollment's person (``entity_id``); events without an enrollment are dropped."""
    return events.join(enrollments.select("enrollment_id", "entity_id"), "enrollment_id", "inner")


def single_values(values: DataFrame, fields: Iterable[str], events: DataFrame | None = None) -> DataFrame:
    """One row per event holding any of ``fields``, one column per field.

    A field's column holds its value when every row of that field for the event carries the same
    non-null text; it is null when the field is absent, null, or repeated with different values.
    All fields are gathered in one aggregation keyed by ``event_id`` (one shuffle). With ``events``,
    only values of those events are gathered, so a short window does not aggregate all history.
    """
    fields = list(fields)
    df = values.filter(F.col("field").isin(fields))
    if events is not None:
        df = df.join(events.select("event_id"), "event_id", "left_semi")
    aggs = []
    for f in fields:
        v = F.when(F.col("field") == f, F.col("value"))
        aggs += [F.min(v).alias(f"{f}__lo"), F.max(v).alias(f"{f}__hi"),
                 F.count(v).alias(f"{f}__nn"), F.count_if(F.col("field") == f).alias(f"{f}__n")]
    grouped = df.groupBy("event_id").agg(*aggs)
    out = [F.col("event_id")]
    for f in fields:
        lo, hi, nn, n = (F.col(f"{f}__{s}") for s in ("lo", "hi", "nn", "n"))
        out.append(F.when((nn == n) & (lo == hi), lo).alias(f))
    return grouped.select(*out)


def events_with_value_matching(values: DataFrame, field: str, predicate: Column) -> DataFrame:
    """Distinct ``event_id`` of events where any row of ``field`` satisfies ``predicate``."""
    return (values.filter((F.col("field") == field) & predicate)
            .select("event_id").distinct())


def contains_ci(word: str) -> Column:
    """Case-insensitive substring test on the ``value`` column."""
    return F.lower(F.col("value")).contains(word.lower())
