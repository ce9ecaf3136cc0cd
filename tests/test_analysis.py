"""Cross-tabulation, period lists, group starts and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carewatch.operators.analysis import clean_label, in_periods, mark_group_starts, pivot_table


def test_pivot_table_average_and_missing_cells(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 1, 4.0), ("b", 2, 5.0)], "r string, k int, v double")
    got = {r.r: (r["1"], r["2"]) for r in pivot_table(df, ["r"], "k", [1, 2], "v").collect()}
    assert got == {"a": (3.0, None), "b": (None, 5.0)}


def test_in_periods(spark):
    days = [dt.date(2019, 5, 3), dt.date(2020, 1, 1), dt.date(2018, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(in_periods("d", ["201905", "2020"]).alias("x"))
    assert [r.x for r in df.collect()] == [True, True, False]


def test_group_starts_and_labels(spark):
    df = spark.createDataFrame([("p", 2), ("p", 1), ("q", 3)], "g string, o int")
    got = sorted((r.g, r.o, r.group_start) for r in mark_group_starts(df, ["g"], ["o"]).collect())
    assert got == [("p", 1, True), ("p", 2, False), ("q", 3, True)]
    lab = spark.createDataFrame([("2019-01-02 00:00:00.0",), ("Number of complaints",)], "s string")
    out = [r.c for r in lab.select(clean_label(F.col("s"), {"Number of ": ""}).alias("c")).collect()]
    assert out == ["2019-01-02", "complaints"]


def test_shared_person_keys(spark):
    from carewatch.plans.quality import shared_person_keys
    from tests.helpers import tables, ts

    day = ts("2019-01-01 00:00:00")
    # Made-up phone numbers and nurse keys.
    attributes = [(1, "phone", "0820000001"), (2, "phone", " 0820000001"), (3, "phone", "0820000001"),
                  (4, "phone", "0820000002"), (5, "phone", ""), (6, "phone", " "), (7, "phone", None),
                  (1, "nurse_key", "NK1"), (8, "nurse_key", "NK1"), (8, "nurse_key", "NK1"),
                  (9, "nurse_key", "NK2"), (9, "language", "0820000002"), (10, "phone", "0820000002 ")]
    enrollments = [(100, 1, "mother", day, "ACTIVE"), (101, 2, "mother", day, "ACTIVE"),
                   (102, 2, "nurse", day, "ACTIVE"), (103, 8, "nurse", day, "ACTIVE"),
                   (104, None, "nurse", day, "ACTIVE")]
    t = tables(spark, person_attributes=attributes, enrollments=enrollments)
    got = sorted(tuple(r) for r in shared_person_keys(t).collect())
    assert got == [("nurse_key", "NK1", 2, 1, 1, 1),
                   ("phone", "0820000001", 3, 2, 2, 1),
                   ("phone", "0820000002", 2, 2, 0, 0)]
