"""Subtree sums over the numbered tree and expected reports, against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carewatch.config import Params
from carewatch.operators.subtrees import number_subtrees, running_totals, subtree_totals
from carewatch.plans import scorecard as SC
from tests.helpers import frame, tables, ts


def _unit(u, parent, opened=dt.date(2010, 1, 1), closed=False):
    return u, f"u{u}", parent, f"Unit {u}", None, False, opened, closed


def _random_tree(seed: int, n: int = 60):
    rng = random.Random(seed)
    parents = {1: None, 2: None, 3: 999} | {u: rng.randrange(1, u) for u in range(4, n)}  # 999 is not in the table
    ids = list(range(1, n))
    rng.shuffle(ids)
    names = dict(zip(range(1, n), ids))
    return {names[u]: names.get(p, p) for u, p in parents.items()}


def _below(parents, top):
    found = {top}
    while more := {u for u, p in parents.items() if p in found} - found:
        found |= more
    return found


def test_subtrees_are_intervals(spark):
    parents = _random_tree(1)
    numbered = number_subtrees(frame(spark, "org_units", [_unit(u, p) for u, p in parents.items()]))
    place = {r.org_unit_id: (r.first, r.last) for r in numbered.collect()}
    assert sorted(first for first, _ in place.values()) == list(range(1, len(parents) + 1))
    for top, (first, last) in place.items():
        assert {u for u, (own, _) in place.items() if first <= own <= last} == _below(parents, top)
    facts = numbered.select("*", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("g")).withColumn("n", F.col("org_unit_id") * F.when(F.col("g") == "a", 1).otherwise(2))
    for r in subtree_totals(facts, ["g"], ["n"]).collect():
        assert r.n == sum(_below(parents, r.org_unit_id)) * (1 if r.g == "a" else 2)


def test_units_on_a_cycle_stand_alone(spark):
    numbered = number_subtrees(frame(spark, "org_units", [_unit(1, None), _unit(2, 1), _unit(5, 6), _unit(6, 5)]))
    place = {r.org_unit_id: r.last - r.first + 1 for r in numbered.collect()}
    assert place == {1: 2, 2: 1, 5: 1, 6: 1}


def test_running_totals_do_not_depend_on_the_block(spark):
    rows = [(g, i, (i * 7 + g) % 5) for g in (1, 2) for i in range(1, 40) if i % 4]
    df = spark.createDataFrame(rows, "g int, i long, n long")
    want = {(g, i): sum(n for h, j, n in rows if h == g and j <= i) for g, i, _ in rows}
    for block in (1, 3, 1000):
        assert {(r.g, r.i): r.n_upto for r in running_totals(df, ["g"], "i", ["n"], block).collect()} == want


def test_scorecard_has_zero_rows_and_compares_months(spark):
    parents = {1: None, 2: 1, 3: 1, 4: 2}
    events = [(i, 1, "registration", u, ts(when), ts("2020-07-01")) for i, (u, when) in enumerate(
        [(4, "2019-05-31 23:59:59"), (4, "2020-05-01"), (2, "2020-05-02"), (3, "2020-06-30"), (77, "2020-06-01"), (4, "2020-07-01")])]
    stored = [("prior_year_first_visits", "default", "month", dt.date(2020, 5, 1), 4, " 2.5 ", "x", dt.date(2020, 1, 1), ts("2020-01-01"), False, True),
              ("prior_year_first_visits", "default", "day", dt.date(2020, 5, 9), 2, "n/a", "x", dt.date(2020, 1, 1), ts("2020-01-01"), False, False),
              ("prior_year_first_visits", "default", "day", dt.date(2016, 12, 20), 2, "9", "x", dt.date(2020, 1, 1), ts("2020-01-01"), False, False)]
    t = tables(spark, org_units=[_unit(u, p) for u, p in parents.items()], program_events=events + events[:2], metric_values=stored,
               enrollments=[(1, 1, "mother", ts("2019-01-01"), "active")])
    rows = {(r.org_unit_id, r.month): tuple(r)[2:] for r in SC.unit_scorecard(t, Params(as_of=dt.date(2020, 7, 15))).collect()}
    assert len(rows) == 4 * 70
    assert rows[1, dt.date(2020, 5, 1)] == (2, 2.5, 80.0, 0, 1, 2)
    assert rows[1, dt.date(2020, 6, 1)] == (1, 0.0, None, 2, 0, 3)
    assert rows[4, dt.date(2014, 9, 1)] == (0, 0.0, None, None, None, 0)
    assert rows[2, dt.date(2016, 12, 1)] == (0, 0.0, None, 0, 0, 0)


def test_reporting_counts_open_facilities_and_numeric_values_only(spark):
    units = [_unit(1, None), _unit(2, 1), _unit(3, 2), _unit(4, 3), _unit(50, 4), _unit(51, 4, opened=dt.date(2020, 5, 2)), _unit(52, 4, closed=True)]

    def value(unit, day, text, metric="first_visits", kind="day"):
        return metric, "default", kind, day, unit, text, "x", dt.date(2020, 1, 1), ts("2020-01-01"), False, True

    stored = [value(50, dt.date(2020, 5, 3), "0"), value(50, dt.date(2020, 5, 4), "7"), value(50, dt.date(2020, 6, 1), "n/a"),
              value(51, dt.date(2020, 5, 3), "4"), value(51, dt.date(2020, 6, 3), " 4.0 "), value(52, dt.date(2020, 6, 3), "4"), value(50, dt.date(2020, 6, 3), "")]
    t = tables(spark, org_units=units, metric_values=stored,
               metric_catalog=[("first_visits", "default", 1, "antenatal_inputs", "First visits"), ("registrations", "default", 2, "signups", "R")])
    rows = {r.month: tuple(r) for r in SC.antenatal_reporting_rates(t, Params(as_of=dt.date(2020, 7, 15))).collect()}
    assert len(rows) == 70
    assert rows[dt.date(2020, 5, 1)] == (3, dt.date(2020, 5, 1), "first_visits", 1, 1, 100.0)
    assert rows[dt.date(2020, 6, 1)] == (3, dt.date(2020, 6, 1), "first_visits", 2, 1, 50.0)
