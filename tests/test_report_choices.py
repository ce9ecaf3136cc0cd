"""Periods, units, conditions and groupings that a reader picks for a report, on a small built tree."""

from __future__ import annotations

import datetime as dt

import pytest

from carewatch.config import Params
from carewatch.plans import event_reports as E
from carewatch.plans import reports as R
from tests.helpers import tables, ts

D = dt.date(2015, 1, 1)
P = Params(as_of=dt.date(2020, 3, 15))
# Made-up tree: country 1 > provinces 2 and 12 > one district, sub-district and facility each.
UNITS = [(u, f"u{u}", parent, f"unit {u}", None, False, D, False)
         for u, parent in [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (12, 1), (13, 12), (14, 13), (15, 14)]]


def _fact(metric: str, day: dt.date, unit: int, value: str) -> tuple:
    return (metric, "default", "month", day, unit, value, "test", day, ts("2020-01-01 00:00:00"), False, False)


@pytest.fixture(scope="module")
def t(spark):
    months = [(dt.date(2018, 12, 1), 1), (dt.date(2019, 1, 1), 10), (dt.date(2019, 12, 31), 100), (dt.date(2020, 1, 1), 1000)]
    metrics = ["registrations", "target_prior_year_first_visits", "gestation_low", "compliments",
               "nurse_registrations_provincial", "nurse_registrations_facility", "chw_conversions_m0"]
    facts = [_fact(m, day, unit, str(n * k)) for m in metrics for day, n in months for unit, k in ((5, 1), (15, 2))]
    # Made-up helpdesk events: id, unit, time, type, category.
    desk = [(1, 5, "2019-12-31 23:59:59", "Compliment", "staff"), (2, 15, "2020-01-01 00:00:00", "Compliment", "staff"),
            (3, 5, "2020-01-31 10:00:00", "Complaint", "stock"), (4, 15, "2020-02-01 00:00:00", "Complaint", "staff"),
            (5, 5, "2020-02-02 00:00:00", "Compliment", "stock")]
    return tables(spark, org_units=UNITS, metric_values=facts,
                  program_events=[(i, i, "helpdesk", unit, ts(at), ts(at)) for i, unit, at, _, _ in desk],
                  event_values=[row for i, _, _, kind, category in desk
                                for row in ((i, "helpdesk_type", kind), (i, "helpdesk_category", category))])


def test_picked_periods_replace_the_range(t):
    def total(periods):
        rows = R.stored(t, ["registrations"], start=dt.date(2019, 1, 1), before=dt.date(2020, 1, 1), periods=periods).collect()
        return sum(r.num for r in rows if r.org_unit_id == 5)

    assert [total(p) for p in (["2019"], ["201901", "2020"], ["201812"], [], None)] == [110, 1010, 1, 0, 110]


def test_every_report_sums_only_the_picked_periods(t):
    periods, expected = ["201901", "2020"], 1010

    def value(df, column, unit=5):
        return {r["org_unit_id"]: r[column] for r in df.collect()}[unit]

    assert value(R.targets_by_subdistrict(t, P, periods=periods), "registrations", 4) == expected
    assert value(R.targets_by_facility(t, P, root=2, periods=periods), "target") == expected
    assert value(R.gestation_national(t, P, periods=periods), "low", 1) == 3 * expected
    assert value(R.gestation_drilldown(t, P, root=2, hide_zero=False, periods=periods), "low") == expected
    assert value(R.helpdesk_satisfaction(t, P, periods=periods), "compliments", 12) == 2 * expected
    assert value(R.nurse_national(t, P, periods=periods), "facility", 1) == 3 * expected
    assert value(R.nurse_drilldown(t, P, hide_zero=False, periods=periods), "total") == 2 * expected
    funnel = {(r.channel, r.band): r.conversions for r in R.conversion_funnel(t, P, periods=periods).collect()}
    assert funnel["chw", "m0"] == 3 * expected


def test_nurse_columns_are_optional(t):
    assert not [c for c in R.targets_by_subdistrict(t, P, include_nurses=False).columns if "nurse" in c]


def test_nurse_drilldown_below_a_unit_keeps_shares_of_the_parent(t):
    rows = {r.org_unit_id: r.total_share for r in R.nurse_drilldown(t, P, root=12).collect()}
    assert rows == {12: 67.0, 13: 100.0, 14: 100.0, 15: 100.0}


def test_helpdesk_listing_by_unit_and_period(t):
    def ids(**choice):
        return [r.event_id for r in E.helpdesk_listing(t, P, **choice).orderBy("row_no").collect()]

    assert ids() == [1, 2, 5]
    assert ids(root=2) == [1, 5]
    assert ids(periods=["2020"]) == [2, 5]
    assert ids(root=2, periods=["202001", "2019"]) == [1]


def test_dashboards_below_a_unit(t):
    trend = {(r.kind, r.month.month): r.events for r in E.feedback_trend(t, P, root=2).collect() if r.events}
    assert trend == {("compliment", 12): 1, ("complaint", 1): 1, ("compliment", 2): 1}
    units = [(r.org_unit_id, r.month.month, r.complaints) for r in E.complaints_by_unit(t, P, level=3, root=12).collect()]
    assert units == [(13, 2, 1)]


def test_slices_group_by_the_chosen_axes(t):
    got = R.metric_slice(t, metrics=["registrations"], root=1, periods=["2019", "2020"], by=["metric"]).collect()
    assert [tuple(r) for r in got] == [("registrations", 3330.0)]
    by_value = E.event_counts_by_field(t, root=1, where={"helpdesk_type": "Compliment"}, by=["value"]).collect()
    assert sorted(tuple(r) for r in by_value) == [("staff", 2), ("stock", 1)]
    by_month = E.event_counts_by_field(t, periods=["2020"], by=["month"]).collect()
    assert sorted((r.month.month, r.events) for r in by_month) == [(1, 2), (2, 2)]


def test_fields_match_in_any_case(t):
    exact = E.event_counts_by_field(t, where={"helpdesk_type": "Compliment"}, by=["value"]).collect()
    assert sorted(E.event_counts_by_field(t, where={"helpdesk_type": "cOMPLIMENT"}, by=["value"]).collect()) == sorted(exact)


def test_crosstab_takes_any_axes_and_aggregate(spark, sf001):
    from carewatch.sources.tables import Tables

    full = Tables(spark, sf001)
    listed = E.event_counts_by_field(full, periods=["2019"], where={"helpdesk_type": "complaint"}, by=["month"]).collect()
    table = E.helpdesk_crosstab(full, P, rows=("year",), columns="month", agg="count", periods=["2019"])
    row, = table.collect()
    assert row.year == "2019" and table.columns[1:] == sorted(table.columns[1:])
    assert all(row[f"2019-{r.month.month:02d}"] >= r.events for r in listed)
    counts = E.helpdesk_crosstab(full, P, rows=("province", "district"), columns="category", agg="count", periods=["2019"]).collect()
    assert sum(v for r in counts for v in r[2:] if v) == sum(row[1:])
    means, sums = (E.helpdesk_crosstab(full, P, rows=("operator",), columns="year", agg=agg).orderBy("operator").collect() for agg in ("avg", "max"))
    assert all(m is None or m <= s for a, b in zip(means, sums) for m, s in zip(a[1:], b[1:]))
    with pytest.raises(ValueError, match="unknown axes: village"):
        E.helpdesk_crosstab(full, P, rows=("village",))


def test_display_table_takes_a_separator_and_marks_provinces(spark, sf001):
    from carewatch import jobs

    plain = jobs.display_achievement_table(spark, sf001).orderBy("row_no").collect()
    shown = jobs.display_achievement_table(spark, sf001, thousands=" ", mark_groups=True).orderBy("row_no").collect()
    assert [r.registrations and r.registrations.replace(" ", ",") for r in shown] == [r.registrations for r in plain]
    provinces = {r.org_unit_id for r in jobs.org_unit_paths(spark, sf001).where("depth = 2").collect()}
    assert {r.org_unit_id for r in shown if r.group_start} == provinces | {None}
