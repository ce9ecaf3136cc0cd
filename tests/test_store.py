"""Fact store merges: audit before write, idempotent reruns, untouched months, purge and backfill."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carewatch.sources import store as S
from tests.helpers import frame

RUN = dt.datetime(2020, 7, 15, 6, 0, 0)
TALLY_SCHEMA = "metric string, category string, period_type string, period_start date, org_unit_id bigint, value double"
SERIES_SCHEMA = "metric string, category string"


def _stored(spark):
    d = dt.date
    rows = [
        ("registrations", "default", "day", d(2020, 6, 1), 10, "3", "import", d(2020, 6, 2), dt.datetime(2020, 6, 2), False, False),
        ("registrations", "default", "day", d(2020, 6, 2), 10, "n/a", "import", d(2020, 6, 3), dt.datetime(2020, 6, 3), False, False),
        ("registrations", "default", "day", d(2020, 6, 2), 10, "n/a", "import", d(2020, 6, 3), dt.datetime(2020, 6, 3), False, False),
        ("registrations", "default", "day", d(2020, 5, 9), 11, "7", "import", d(2020, 5, 10), dt.datetime(2020, 5, 10), True, False),
        ("opt_outs_total", "default", "day", d(2020, 4, 1), 10, "2", "import", d(2020, 4, 2), dt.datetime(2020, 4, 2), False, True),
    ]
    return frame(spark, "metric_values", rows)


def _tally(spark):
    d = dt.date
    return spark.createDataFrame([
        ("registrations", "default", "day", d(2020, 6, 1), 10, 3.0),   # matched, unchanged
        ("registrations", "default", "day", d(2020, 6, 2), 10, 4.0),   # stored text is not a number: changed
        ("registrations", "default", "day", d(2020, 6, 3), 12, 1.0),   # inserted
    ], TALLY_SCHEMA)


def _series(spark):
    return spark.createDataFrame([("registrations", "default"), ("chw_identifications", "default")], SERIES_SCHEMA)


def test_merge_audits_then_writes_and_reruns_cleanly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store")
    S.init_store(_stored(spark), path)
    first = {r.metric: r for r in S.merge(spark, path, _tally(spark), _series(spark), RUN).collect()}
    assert (first["registrations"].inserted, first["registrations"].matched, first["registrations"].changed) == (1, 2, 1)
    assert (first["chw_identifications"].inserted, first["chw_identifications"].matched) == (0, 0)
    after = {(r.period_start, r.org_unit_id): r for r in S.read_store(spark, path).collect()}
    assert len(after) == 5
    assert after[(dt.date(2020, 6, 2), 10)].value == "4"
    assert after[(dt.date(2020, 6, 2), 10)].stored_by == "import"
    new = after[(dt.date(2020, 6, 3), 12)]
    assert (new.value, new.stored_by, new.followup, new.deleted, new.last_updated) == ("1", "refresh", False, False, RUN)
    # Months outside the tally keep every column.
    assert after[(dt.date(2020, 5, 9), 11)].followup is True
    assert after[(dt.date(2020, 4, 1), 10)].deleted is True
    second = {r.metric: r for r in S.merge(spark, path, _tally(spark), _series(spark), RUN).collect()}
    assert (second["registrations"].inserted, second["registrations"].matched, second["registrations"].changed) == (0, 3, 0)
    assert sorted(map(tuple, S.read_store(spark, path).collect())) == sorted(map(tuple, after.values()))


def test_merge_stages_no_file_per_month(spark, monkeypatch):
    files, remove = [], S.remove_scratch

    def counted(session, path):
        files.append(session.read.option("recursiveFileLookup", "true").parquet(path).select(F.input_file_name()).distinct().count())
        remove(session, path)

    monkeypatch.setattr(S, "remove_scratch", counted)
    months = [dt.date(2015 + i // 12, 1 + i % 12, 1) for i in range(48)]
    tally = spark.createDataFrame([("registrations", "default", "day", m, 10, 1.0) for m in months],
                                  "metric string, category string, period_type string, period_start date, org_unit_id long, value double")
    path = os.path.join(tempfile.mkdtemp(), "store")
    assert [r.inserted for r in S.merge(spark, path, tally, _series(spark), RUN).collect() if r.metric == "registrations"] == [48]
    assert S.read_store(spark, path, months[:2]).count() == 2
    assert len(files) == 1 and files[0] <= 8


def test_remove_and_replace_series(spark):
    stored = _stored(spark)
    purged = S.remove_series(stored, spark.createDataFrame([("opt_outs_total",)], "metric string"))
    assert purged.filter(F.col("metric") == "opt_outs_total").count() == 0
    assert purged.count() == 4
    d = dt.date
    recount = spark.createDataFrame([("registrations", "default", "day", d(2020, 6, 1), 10, 5.0)], TALLY_SCHEMA)
    replaced = S.replace_series(stored.dropDuplicates(), recount, ["registrations"], RUN).collect()
    regs = [r for r in replaced if r.metric == "registrations"]
    assert [(r.period_start, r.value, r.stored_by) for r in regs] == [(d(2020, 6, 1), "5", "import")]
    assert len([r for r in replaced if r.metric == "opt_outs_total"]) == 1


def test_refresh_round_trip(spark, sf001):
    """A full refresh stores exactly the recounted tallies, audits every series and reruns cleanly."""
    from carewatch.config import Params
    from carewatch.functions.values import stored_number
    from carewatch.plans import refresh as RF
    from carewatch.sources.tables import STORE_KEY, Tables

    t, p = Tables(spark, sf001), Params()
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "store")
    S.init_store(t.metric_values, path)
    audit = RF.refresh(t, p, path, RUN).collect()
    series = {(r.metric, r.category) for r in t.metric_catalog.filter(F.col("family") != "antenatal_inputs").collect()}
    assert {(r.metric, r.category) for r in audit} == series
    assert len(audit) == len(series)

    tally = {tuple(r[:5]): r.value for r in RF.family_tallies(t, p).collect()}
    assert len(tally) == sum(r.inserted + r.matched for r in audit)
    stored = {tuple(r[:5]): r.num for r in S.read_store(spark, path)
              .select(*STORE_KEY, stored_number("value").alias("num")).collect()}
    assert all(float(stored[k]) == v for k, v in tally.items())
    # Every stored key the tally does not hold keeps its first stored row.
    before = {tuple(r[:5]) for r in t.metric_values.select(*STORE_KEY).distinct().collect()}
    assert set(stored) == before | set(tally)

    again = RF.refresh(t, p, path, RUN).collect()
    assert all(r.inserted == 0 and r.changed == 0 for r in again)
    assert sum(r.matched for r in again) == len(tally)


def test_restate_signups_touches_only_signup_series(spark, sf001):
    from carewatch import config as C
    from carewatch.config import Params
    from carewatch.plans import metrics as M
    from carewatch.plans import refresh as RF
    from carewatch.sources.tables import STORE_KEY, Tables

    t, p = Tables(spark, sf001), Params()
    path = os.path.join(tempfile.mkdtemp(prefix="restate-test-"), "store")
    S.init_store(t.metric_values, path)
    before = {tuple(r) for r in S.read_store(spark, path).collect()}
    audit = RF.restate_signups(t, p, path, RUN).collect()
    assert sorted(r.metric for r in audit) == sorted(C.SIGNUP_METRICS.values())
    tally = {tuple(r[:5]): r.value for r in M.signups(t, p).collect()}
    assert sum(r.inserted + r.matched for r in audit) == len(tally)
    after = S.read_store(spark, path).collect()
    signup = set(C.SIGNUP_METRICS.values())
    assert {tuple(r) for r in after if r.metric not in signup} == {r for r in before if r[0] not in signup}
    stored = {tuple(r[k] for k in STORE_KEY): r.value for r in after}
    assert all(stored[k] == str(v) for k, v in tally.items())
