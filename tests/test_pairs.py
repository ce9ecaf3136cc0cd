"""Conversion counts and lag bands against brute-force pairs on small built tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from carewatch.config import Params
from carewatch.plans import metrics as M
from tests.helpers import tables
from tests.test_dates import months_python

AS_OF = dt.date(2020, 7, 15)


def _events(seed: int = 3):
    rng = random.Random(seed)
    rows, eid = [], 1
    stages = ["registration", "chw_identification", "public_subscription"]
    for enrollment in range(1, 40):
        # One heavy enrollment, several with many events at the same instant or at month ends.
        n = 40 if enrollment == 1 else rng.randrange(1, 6)
        for _ in range(n):
            day = dt.datetime(2018, 1, 31) + dt.timedelta(days=rng.choice([0, 28, 29, 30, 59, 90, 200, -10]))
            when = day + dt.timedelta(hours=rng.choice([0, 0, 13]))
            stage = rng.choice(stages)
            unit = rng.choice([10, 11, 12])
            when = None if rng.random() < 0.05 else when
            rows.append((eid, enrollment, stage, unit, when, dt.datetime(2020, 1, 1)))
            if rng.random() < 0.1:  # an exact repeated export of the same event
                rows.append((eid, enrollment, stage, unit, when, dt.datetime(2020, 1, 1)))
            eid += 1
    return rows


def _brute(rows, p: Params):
    events = {r[0]: r for r in rows}.values()
    regs = [e for e in events if e[2] == "registration" and e[4] is not None
            and dt.datetime.combine(p.window_start, dt.time()) <= e[4] < dt.datetime.combine(p.as_of, dt.time())]
    subs = [e for e in events if e[2] != "registration" and e[4] is not None]
    totals, bands = Counter(), Counter()
    for r in regs:
        for s in subs:
            if s[1] != r[1]:
                continue
            ch = "chw" if s[2] == "chw_identification" else "public"
            key = (r[3], r[4].date())
            totals[(f"{ch}_conversions",) + key] += 1
            m = months_python(s[4], r[4])
            band = "m0" if m < 1 else "m1" if m == 1 else "m2" if m == 2 else "m3plus"
            bands[(f"{ch}_conversions_{band}",) + key] += 1
    return totals, bands


def _as_counter(df):
    return Counter({(r.metric, r.org_unit_id, r.period_start): r.value for r in df.collect()})


def test_conversions_and_lag_bands_match_pairs(spark):
    rows = _events()
    enrollments = [(e, e, "mother", dt.datetime(2018, 1, 1), "active") for e in range(1, 40)]
    t = tables(spark, program_events=rows, enrollments=enrollments)
    p = Params(as_of=AS_OF, days=2300)
    totals, bands = _brute(rows, p)
    assert _as_counter(M.conversions(t, p)) == +totals
    assert _as_counter(M.conversion_lags(t, p)) == +bands


def test_crowded_enrollments_are_counted_alike(spark, monkeypatch):
    from carewatch.operators import pairs

    rows = _events(5)
    t = tables(spark, program_events=rows)
    p = Params(as_of=AS_OF, days=2300)
    monkeypatch.setattr(pairs, "CROWDED", 3)
    assert 0 < pairs.crowded_enrollments(t.program_events).count() < 39
    assert _as_counter(M.conversion_lags(t, p)) == +_brute(rows, p)[1]


def test_lag_bands_move_events_few_times(spark):
    t = tables(spark, program_events=_events())
    plan = M.conversion_lags(t, Params(as_of=AS_OF, days=2300))._jdf.queryExecution().executedPlan().toString()
    # Copies of registrations and of subscriptions, events to their enrollment, counts to their unit and day.
    assert 0 < plan.count("Exchange hashpartitioning") <= 4


def test_per_band_lookback_equals_a_run_with_that_lookback(spark, sf001):
    from pyspark.sql import functions as F

    from carewatch import jobs

    band_days = {"m0": 30, "m2": 400, "m3plus": 5000}
    mixed = jobs.conversion_lag_bands(spark, sf001, band_days=band_days)
    default_days = Params().days
    for band in ("m0", "m1", "m2", "m3plus"):
        days = band_days.get(band, default_days)
        mine = F.col("metric").endswith(f"_{band}")
        got = sorted(tuple(r) for r in mixed.filter(mine).collect())
        want = sorted(tuple(r) for r in jobs.conversion_lag_bands(spark, sf001, days=days).filter(mine).collect())
        assert got == want, band
        assert got, band


def test_counts_within_a_heavy_day_equal_a_plain_count(spark):
    from carewatch.operators.pairs import counts_within_day

    rng = random.Random(9)
    day = 86_400_000_000
    near = [day * 4 + base + rng.randrange(-2, 3) for base in (1 << 13, 1 << 26, 5 << 26, 7 << 13) for _ in range(20)]
    times = near + [day * 4 + rng.randrange(day) for _ in range(400)] + [day * 4, day * 5 - 1]
    origins = Counter(rng.choice(times) for _ in range(900))
    probes = set(rng.sample(times, 150)) | {day * 4, day * 5 - 1}
    o = spark.createDataFrame([(1, 7, 4, w, n, 2 * n) for w, n in origins.items()] + [(1, 7, 5, day * 5, 50, 50), (2, 7, 4, day * 4, 50, 50)],
                              "enrollment_id long, m int, d long, w long, n_chw long, n_public long")
    p = spark.createDataFrame([(1, 7, 4, w) for w in probes] + [(3, 7, 4, day * 4)], "enrollment_id long, m int, d long, w long")
    got = {(r.enrollment_id, r.w): (r.c_chw, r.c_public) for r in
           counts_within_day(o, p, ["enrollment_id", "m", "d"], ["chw", "public"]).collect()}
    want = {(1, w): sum(n for at, n in origins.items() if at <= w) for w in probes} | {(3, day * 4): 0}
    assert got == {key: (n, 2 * n) for key, n in want.items()}
