"""Registration forecasts on series whose future is known, and against last year's values on the extracts."""

from __future__ import annotations

import datetime as dt

import numpy as np

from carewatch import jobs
from carewatch.config import Params
from carewatch.plans.forecast import forecast_province, forecast_series, registration_forecast
from tests.helpers import tables, ts


def test_a_growing_series_keeps_its_season():
    season = np.array([1, 1, 1, 1, 1, 3, 1, 1, 1, 1, 1, 0.5])
    counts = np.concatenate([season * level for level in (10, 20, 40, 80)])
    ahead = forecast_series(counts, 12, 12, 1.0)
    assert np.allclose(ahead, 80 * season)
    assert np.allclose(forecast_series(counts[:-5], 5, 6, 0.0), counts[-11:-5].mean())


def test_errors_come_from_months_that_were_not_fitted():
    made = forecast_province(np.tile([5.0, 7.0, 9.0], 20), 6)
    assert (made["low"] <= made["forecast"]).all() and len(made) == 6
    changed = np.tile([5.0, 7.0, 9.0], 20)
    changed[-6:] += 100  # only the tested months change: the level at their start is what it was
    assert forecast_province(changed, 6)["error"][0] > made["error"][0] + 20


def test_short_and_empty_series():
    for counts in ([], [4.0], [0.0] * 30):
        made = forecast_province(np.array(counts), 6)
        assert len(made) == 6 and made["forecast"].notna().all()
    assert forecast_province(np.array([4.0] * 5), 3)["error"].isna().all()


def test_every_province_has_every_month(spark):
    units = [(u, f"u{u}", parent, f"Unit {u}", None, False, dt.date(2010, 1, 1), False) for u, parent in [(1, None), (2, 1), (3, 1), (20, 2)]]
    events = [(i, 1, "registration", 20, ts(f"2019-{i + 1:02d}-03"), ts("2020-01-01")) for i in range(12)]
    t = tables(spark, org_units=units, program_events=events * 2, enrollments=[(1, 1, "mother", ts("2019-01-01"), "active")])
    rows = {(r.org_unit_id, r.month): r.forecast for r in registration_forecast(t, Params(as_of=dt.date(2020, 1, 15)), months=3).collect()}
    months = [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    assert set(rows) == {(u, m) for u in (2, 3) for m in months}
    assert all(rows[3, m] == 0 and rows[2, m] > 0.5 for m in months)


def test_better_than_last_years_values(spark, sf001):
    errors = {r.org_unit_id: (r.error, r.last_year_error) for r in jobs.registration_forecast(spark, sf001).collect()}
    assert sum(e for e, _ in errors.values()) < 0.9 * sum(e for _, e in errors.values())
