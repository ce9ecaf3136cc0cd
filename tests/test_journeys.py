"""Transitions, survival, pregnancies and exact medians against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from carewatch.config import Params
from carewatch.operators.medians import exact_median
from carewatch.plans import journeys as J
from carewatch.plans import quality as Q
from tests.helpers import tables, ts

CREATED = ts("2020-01-01")
UNITS = [(1, "u1", None, "Country", None, False, dt.date(2010, 1, 1), False), (2, "u2", 1, "Province", None, False, dt.date(2010, 1, 1), False)]


def test_medians_with_one_value_held_very_often(spark):
    rng = random.Random(1)
    values = {"a": [7] * 900 + [rng.randrange(10**10) for _ in range(1000)], "b": [3, 10**10], "c": [5], "d": [0, 0, 0, 1]}
    counts = spark.createDataFrame([(k, v, values[k].count(v)) for k in values for v in sorted(set(values[k]))], "k string, v long, n long")
    got = {r.k: r["median"] for r in exact_median(counts, ["k"], "v", (10**8, 10**4, 1)).collect()}
    assert got == {k: statistics.median(v) for k, v in values.items()}


def test_transitions_of_a_crowded_enrollment(spark):
    """One enrollment holds most events, many at the same time or within one hour."""
    rng = random.Random(2)
    stages = ["registration", "opt_out", "helpdesk"]
    rows = []
    for i in range(600):
        when = ts("2019-01-01") + dt.timedelta(minutes=rng.choice([rng.randrange(90), rng.randrange(10**6)]))
        rows.append((i, 1 if i % 3 else i, rng.choice(stages), 2, None if i % 50 == 0 else when, CREATED))
    t = tables(spark, program_events=rows + rows[:40])
    paths = defaultdict(list)
    for event, enrollment, stage, _, when, _ in rows:
        if when:
            paths[enrollment].append((when, event, stage))
    times, held = defaultdict(list), defaultdict(set)
    for enrollment, path in paths.items():
        path = [(None, None, None), *sorted(path), (None, None, None)]
        for (a, _, x), (b, _, y) in zip(path, path[1:]):
            times[x, y].append((b - a) / dt.timedelta(days=1) if a and b else None)
            held[x, y].add(enrollment)
    got = {(r.from_stage, r.to_stage): r for r in J.stage_transitions(t).collect()}
    assert got.keys() == times.keys()
    for pair, row in got.items():
        assert (row.transitions, row.enrollments) == (len(times[pair]), len(held[pair]))
        assert row.median_days == (None if None in pair else pytest.approx(statistics.median(times[pair])))


def test_survival_counts_recent_subscribers_only_while_they_are_seen(spark):
    def event(i, enrollment, stage, when, unit=2):
        return i, enrollment, stage, unit, ts(when), CREATED
    rows = [event(1, 1, "opt_out", "2020-06-01T08:00"), event(2, 1, "registration", "2020-06-01T09:00"),  # left before joining
            event(3, 2, "registration", "2020-06-01T09:00"), event(4, 2, "opt_out", "2020-06-01T09:00"),  # left at once
            event(5, 3, "public_subscription", "2020-06-01"), event(6, 3, "opt_out", "2020-06-15"), event(7, 3, "registration", "2020-06-20"),
            event(8, 4, "registration", "2020-07-10"), event(9, 5, "registration", "2020-07-01", 77), event(10, 99, "registration", "2020-06-01")]
    enrollments = [(i, i, "mother", CREATED, "active") for i in range(1, 6)]
    t = tables(spark, org_units=UNITS, program_events=rows + rows[:3], enrollments=enrollments)
    got = {(r.org_unit_id, r.week): (r.at_risk, r.ended, round(r.remaining, 9)) for r in J.subscription_survival(t, Params(as_of=dt.date(2020, 7, 15))).collect()}
    want = {(2, 0): (4, 1, 0.75), (2, 1): (2, 0, 0.75), (2, 2): (2, 1, 0.375)}
    want |= {(2, week): (1, 0, 0.375) for week in range(3, 7)}
    want |= {(None, week): (1, 0, 1.0) for week in range(3)}
    assert got == want


def test_pregnancies_follow_one_another(spark):
    rng = random.Random(3)
    events, values, due = [], [], {}
    for i in range(300):
        when = ts("2016-01-01") + dt.timedelta(days=rng.randrange(1400), hours=rng.choice([0, 5]))
        events.append((i, rng.randrange(12), "registration", 2, when, CREATED))
        said = rng.choice([None, "0000-00-00", "2017-02-30", str(when.date()), str(when.date() + dt.timedelta(days=rng.randrange(-20, 400)))])
        if rng.random() < 0.9:
            values += [(i, "due_date", said)] * rng.choice([1, 2])
            try:
                due[i] = dt.date.fromisoformat(said or "")
            except ValueError:
                pass
    enrollments = [(i, None if i == 11 else i % 4, "mother", CREATED, "active") for i in range(12)]
    t = tables(spark, program_events=events + events[:30], event_values=values, enrollments=enrollments)
    want = []
    for person in range(4):
        mine = sorted((e[4], e[0]) for e in events if e[1] != 11 and e[1] % 4 == person)
        number, ends = 0, None
        for when, event in mine:
            if ends is None or when.date() > ends:
                usable = due[event] if event in due and due[event] >= when.date() else None
                ends = min(usable or dt.date.max, when.date() + dt.timedelta(days=280))
                number += 1
                want.append([person, number, event, 2, when.date(), usable, 0])
            want[-1][-1] += 1
    assert sorted(map(list, J.registered_pregnancies(t).collect())) == want


def test_suspect_inputs(spark):
    def stored(metric, month, value, unit=2):
        return metric, "total", "monthly", dt.date(2019, month, 1), unit, value, "x", dt.date(2019, 1, 1), CREATED, False, False
    catalog = [(m, "total", i, "antenatal_inputs", m) for i, m in enumerate(("first_visits", "visits_before_20w", "visits_from_20w"))]
    rows = [stored("first_visits", m, v) for m, v in enumerate(("10", " 11 ", "12", "n/a", "10", "16.5"), 1)]
    rows += [stored("visits_before_20w", 1, "4.5"), stored("visits_from_20w", 1, "5.5"), stored("visits_before_20w", 2, "4"), stored("visits_from_20w", 2, "5")]
    rows += [stored("visits_before_20w", 3, "4"), stored("signups", 1, "900")]
    got = {(r.metric, r.period_start.month): (r.value, r.outlier, r.mismatch) for r in Q.suspect_antenatal_inputs(tables(spark, metric_values=rows, metric_catalog=catalog)).collect()}
    assert got == {("first_visits", 2): (11.0, False, True), ("visits_before_20w", 2): (4.0, False, True),
                   ("visits_from_20w", 2): (5.0, False, True), ("first_visits", 6): (16.5, True, False)}


def test_empty_tables(spark):
    t = tables(spark)
    for found in (J.stage_transitions(t), J.subscription_survival(t, Params()), J.registered_pregnancies(t), Q.suspect_antenatal_inputs(t)):
        assert found.collect() == []
