"""Result grids exported by the platform: a header list plus rows of cells by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions.dates import parse_iso_date, parse_response_time


def grid_cells(grids: DataFrame) -> DataFrame:
    """One row per grid, row and header position that the row fills: (grid_id, report, row_no, column, value).

    Cells beyond the headers are dropped; short rows simply lack their last columns; the claimed
    ``height`` is not used. Rows are exploded per grid inside each task, so a large grid is spread
    by its rows, not held as one value downstream.
    """
    rows = grids.select("grid_id", "report", "headers", F.posexplode("rows").alias("r", "cells"))
    cells = rows.select("grid_id", "report", "headers", (F.col("r") + 1).cast("int").alias("row_no"),
                        F.posexplode("cells").alias("c", "value"))
    return (cells.filter(F.col("c") < F.size("headers"))
            .select("grid_id", "report", "row_no", F.element_at("headers", F.col("c") + 1)["name"].alias("column"),
                    "value"))


def height_mismatches(grids: DataFrame) -> DataFrame:
    """Grids whose claimed height differs from their number of rows."""
    return (grids.select("grid_id", "report", "height", F.size(F.coalesce("rows", F.array())).alias("row_count"))
            .filter(F.col("height").isNull() | (F.col("height") != F.col("row_count"))))


# Columns of the typed event table and the grid headers they come from.
EVENT_FIELDS = {
    "event_uid": "psi", "event_date": "eventdate", "unit_uid": "ou", "ouname": "ouname",
    "helpdesk_type": "helpdesk_type", "helpdesk_category": "helpdesk_category",
    "helpdesk_operator": "helpdesk_operator", "helpdesk_message": "helpdesk_message",
    "response_date": "response_date", "due_date": "due_date", "birth_date": "birth_date",
}


def grid_records(grids: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per grid row with a text column per field, found by header name: (grid columns, position, fields).

    Headers may come in any order; of repeated ones the first counts. A missing header or cell gives
    null, cells beyond the headers are ignored. Positions are found once per grid, before its rows are
    spread, so records need no pivot.
    """
    names = F.transform("headers", lambda h: h["name"])
    placed = grids.select("grid_id", "report", "exported_ts", *[F.array_position(names, header).cast("int").alias(f"__{field}")
                                                                for field, header in fields.items()],
                          F.posexplode("rows").alias("position", "cells"))
    return placed.select("grid_id", "report", "exported_ts", "position",
                         *[F.get("cells", F.col(f"__{field}") - 1).alias(field) for field in fields])


def exported_events(grids: DataFrame) -> DataFrame:
    """The newest export of every event as a typed row.

    Newest is the latest export time, then the highest grid, then the last position in it. Rows
    without an event id are left out. Dates are days, alone or with a time; other text gives null. The
    unit's name comes from the grid's own dictionary, else from the row.
    """
    records = grid_records(grids, EVENT_FIELDS).where(F.col("event_uid").rlike(r"\S"))
    newest = (records.groupBy("event_uid")
              .agg(F.max_by(F.struct("grid_id", "report", *[f for f in EVENT_FIELDS if f != "event_uid"]),
                            F.struct("exported_ts", "grid_id", "position")).alias("r"))
              .select("event_uid", "r.*"))
    names = (grids.select("grid_id", F.posexplode("names").alias("at", "entry"))
             .groupBy("grid_id", F.col("entry.key").alias("unit_uid")).agg(F.min_by("entry.value", "at").alias("named")))

    def day(name: str) -> Column:
        return F.coalesce(parse_iso_date(name), F.to_date(parse_response_time(name))).alias(name)

    def filled(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).alias(name)

    return newest.join(names, ["grid_id", "unit_uid"], "left").select(
        "event_uid", "grid_id", "report", day("event_date"), "unit_uid", F.coalesce("named", "ouname").alias("unit_name"),
        *[filled(f"helpdesk_{f}") for f in ("type", "category", "operator", "message")],
        day("response_date"), day("due_date"), day("birth_date"))
