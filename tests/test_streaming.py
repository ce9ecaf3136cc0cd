"""Streaming ingest and daily signups across restarts, with repeats and late events."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carewatch.sources.store import read_store, write_store
from carewatch.streaming import events as ST
from tests.helpers import frame, ts

RUN = dt.datetime(2020, 7, 15)
SERIES = [("registrations", "default"), ("chw_identifications", "default"), ("public_subscriptions", "default")]


def _batch(folder, name, rows):
    """One arriving export file of program events."""
    cols = list(zip(*rows))
    table = pa.table({
        "event_id": pa.array(cols[0], pa.int64()), "enrollment_id": pa.array(cols[1], pa.int64()),
        "stage": pa.array(cols[2], pa.string()), "org_unit_id": pa.array(cols[3], pa.int64()),
        "event_ts": pa.array(cols[4], pa.timestamp("us")), "created_ts": pa.array(cols[5], pa.timestamp("us"))})
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


def test_restart_counts_each_event_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, canonical, store, ckpt = (os.path.join(root, n) for n in ("in", "events", "store", "ckpt"))
    os.makedirs(source)
    first = [(1, 100, "registration", 10, ts("2020-03-01 09:00:00"), ts("2020-03-01 10:00:00")),
             (2, 101, "registration", 10, ts("2020-03-01 00:00:00"), ts("2020-03-01 10:00:00")),
             (3, 102, "public_subscription", 11, ts("2020-03-02 00:00:00"), ts("2020-03-02 10:00:00")),
             (4, 999, "registration", 10, ts("2020-03-01 00:00:00"), ts("2020-03-02 10:00:00")),  # no enrollment
             (5, 100, "registration", 10, None, ts("2020-03-02 10:00:00"))]                       # never carried out
    second = [(1, 100, "registration", 10, ts("2020-03-01 09:00:00"), ts("2020-03-01 10:00:00")),  # repeat, later file
              (6, 103, "registration", 10, ts("2020-03-01 12:00:00"), ts("2020-06-20 10:00:00")),  # late arrival
              (7, 103, "chw_identification", 12, ts("2019-12-31 23:00:00"), ts("2020-06-21 10:00:00"))]
    enrollments = frame(spark, "enrollments", [(e, e, "mother", ts("2019-01-01 00:00:00"), "active")
                                                for e in (100, 101, 102, 103)])
    series = spark.createDataFrame(SERIES, "metric string, category string")

    def run():
        ST.start_event_ingest(ST.event_stream(spark, source, max_files_per_trigger=1), canonical, ckpt + "/events").awaitTermination()
        ST.start_daily_signups(ST.event_stream(spark, source, max_files_per_trigger=1), enrollments,
                               store, series, ckpt + "/counts", RUN).awaitTermination()

    _batch(source, "part-1", first)
    run()
    _batch(source, "part-2", second)
    run()
    run()  # a restart with nothing new changes nothing

    got = Counter({(r.metric, r.period_start, r.org_unit_id): int(r.value) for r in read_store(spark, store).collect()})
    assert got == Counter({("registrations", dt.date(2020, 3, 1), 10): 3,
                           ("public_subscriptions", dt.date(2020, 3, 2), 11): 1,
                           ("chw_identifications", dt.date(2019, 12, 31), 12): 1})
    held = ST.read_canonical(spark, canonical)
    assert held.count() == 7
    assert held.select("event_id").distinct().count() == 7
    assert held.filter(F.col("event_ts").isNull()).count() == 1


def test_stream_merges_into_a_filled_store(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, canonical, store, ckpt = (os.path.join(root, n) for n in ("in", "events", "store", "ckpt"))
    os.makedirs(source)
    day = dt.date(2020, 3, 1)

    def fact(unit, value):
        return ("registrations", "default", "day", day, unit, value, "import", day, ts("2020-03-05 00:00:00"), False, False)

    # Made-up facts: a count to correct, text that is no number, and a unit without events.
    write_store(frame(spark, "metric_values", [fact(10, "7"), fact(11, "n/a"), fact(12, "n/a")]), store)
    _batch(source, "part-1", [(i, 100, "registration", unit, ts("2020-03-01 09:00:00"), ts("2020-03-01 10:00:00"))
                              for i, unit in enumerate((10, 10, 11))])
    enrollments = frame(spark, "enrollments", [(100, 100, "mother", ts("2019-01-01 00:00:00"), "active")])
    series = spark.createDataFrame(SERIES, "metric string, category string")
    ST.start_event_ingest(ST.event_stream(spark, source), canonical, ckpt + "/events").awaitTermination()
    ST.start_daily_signups(ST.event_stream(spark, source), enrollments, store, series, ckpt + "/counts", RUN).awaitTermination()

    counted = ST.streamed_signups(spark, canonical, enrollments, store)
    assert sorted((r.org_unit_id, r.value) for r in counted.collect()) == [(10, 2), (11, 1)]
    assert {r.org_unit_id: r.value for r in read_store(spark, store).collect()} == {10: "2", 11: "1", 12: "n/a"}


def test_a_very_late_repeat_is_known_without_reading_stored_events(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, canonical, ckpt = (os.path.join(root, n) for n in ("in", "events", "ckpt"))
    os.makedirs(source)
    old = [(i, 100, "registration", 10, ts("2016-03-01 09:00:00"), ts("2016-03-02 10:00:00")) for i in range(2000)]
    _batch(source, "part-1", old + old[:50])
    first = ST.start_event_ingest(ST.event_stream(spark, source), canonical, ckpt)
    first.awaitTermination()
    _batch(source, "part-2", old[:3] + [(9999, 100, "registration", 10, ts("2016-03-01 09:00:00"), ts("2020-03-02 10:00:00"))])
    second = ST.start_event_ingest(ST.event_stream(spark, source), canonical, ckpt)
    second.awaitTermination()
    # The second batch reads its own four rows, none of the month's 2000 stored ones.
    assert [sum(p["numInputRows"] for p in q.recentProgress) for q in (first, second)] == [2050, 4]
    held = ST.read_canonical(spark, canonical)
    assert held.count() == held.select("event_id").distinct().count() == 2001
