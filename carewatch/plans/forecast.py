"""Monthly registrations per province for the months ahead, with the error of past forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import add_months, first_of_month
from carewatch.operators.events import with_enrollment
from carewatch.plans.tree import tree_of, unit_paths
from carewatch.sources.tables import Tables

YEAR = 12
SPANS = (3, 6, 12, 24)         # months whose mean is the present level
SEASONS = (0.0, 0.5, 1.0)      # how much of the usual season is believed
TESTED = 12                    # forecasts made at the ends of that many past months measure the error


def forecast_series(counts: np.ndarray, months: int, span: int, season: float) -> np.ndarray:
    """Next ``months`` values of a monthly series: its present level times the season of each month.

    A month's season is its mean over the years against the mean of all months. With few registrations
    that is mostly chance, so ``season`` takes only a part of it. The level is the mean of the last
    ``span`` months after their own season is taken out.
    """
    years = counts[len(counts) % YEAR:].reshape(-1, YEAR)
    usual = years.mean(axis=0) / years.mean() if years.size and years.mean() > 0 else np.ones(YEAR)
    usual = 1 + season * (usual - 1)  # in the order of the last twelve months
    last = counts[-span:]
    of_last = np.resize(usual[::-1], len(last))[::-1]
    level = last.sum() / max(of_last.sum(), 1e-9)
    return level * np.resize(usual, months)


def past_errors(counts: np.ndarray, months: int, ends: range, forecast) -> np.ndarray:
    """Differences between what came and what ``forecast`` said at each of the past ``ends``, one row per end."""
    return np.array([counts[end:end + months] - forecast(counts[:end]) for end in ends])


def forecast_province(counts: np.ndarray, months: int) -> pd.DataFrame:
    """Forecast with an 80% range, and the mean absolute error of past forecasts next to that of last year's values.

    Span and season are those that did best up to a year before the tested forecasts, so the error is
    that of forecasts whose outcome nothing was fitted to. Series too short for a test have no errors.
    """
    options = [(span, season) for span in SPANS for season in SEASONS]

    def best(known: np.ndarray) -> tuple[int, float]:
        ends = range(max(2 * YEAR, len(known) - 2 * YEAR), len(known) - months + 1)
        if not ends:
            return YEAR, 0.0
        return min(options, key=lambda o: np.abs(past_errors(known, months, ends, lambda c: forecast_series(c, months, *o))).mean())

    tested = range(len(counts) - months - TESTED + 1, len(counts) - months + 1)
    error = last_year = low = high = None
    if tested.start >= 2 * YEAR:
        chosen = best(counts[:tested.start])
        missed = past_errors(counts, months, tested, lambda c: forecast_series(c, months, *chosen))
        error = float(np.abs(missed).mean())
        last_year = float(np.abs(past_errors(counts, months, tested, lambda c: c[-YEAR:][:months])).mean())
        low, high = np.quantile(missed, [0.1, 0.9], axis=0)
    ahead = forecast_series(counts, months, *best(counts))
    return pd.DataFrame({"ahead": np.arange(months), "forecast": ahead, "low": None if low is None else np.maximum(ahead + low, 0),
                         "high": None if high is None else np.maximum(ahead + high, 0), "error": error, "last_year_error": last_year})


def registration_forecast(t: Tables, p: Params, months: int = 6) -> DataFrame:
    """Registrations of every province in the next ``months`` months, from ``as_of``'s month on.

    Events are counted per unit and month in Spark; only a province's monthly counts, one short row,
    reach the forecast. Returns org_unit_id, month, forecast, low and high (80% of past outcomes lay
    between), error and last_year_error: mean absolute errors per month of this forecast and of last
    year's values over the last year. ``months`` is at most 12.
    """
    end = first_of_month(p.as_of)
    month = F.trunc("day", "month").alias("month")
    counted = (with_enrollment(t.events([C.REGISTRATION], C.MOTHER_START, end, cols=("event_id", "enrollment_id", "org_unit_id", "event_ts")),
                               t.enrollments)
               .groupBy("org_unit_id", month).agg(F.count(F.lit(1)).alias("n"))
               .join(unit_paths(t).where("l2 is not null").select("org_unit_id", F.col("l2").alias("province")), "org_unit_id")
               .groupBy("province", "month").agg(F.sum("n").alias("n")))
    first = add_months(C.MOTHER_START, 1)  # the programme started within its first month
    span = F.sequence(F.lit(first), F.lit(add_months(end, -1)), F.expr("interval 1 month"))
    grid = tree_of(t).where("depth = 2").select(F.col("org_unit_id").alias("province"), F.explode(span).alias("month"))
    series = (grid.join(counted, ["province", "month"], "left")
              .groupBy("province").agg(F.array_sort(F.collect_list(F.struct("month", F.coalesce("n", F.lit(0)).alias("n")))).alias("s"))
              .select("province", F.col("s.n").alias("counts")))

    def ahead(frames):
        for frame in frames:
            for province, counts in zip(frame["province"], frame["counts"]):
                yield forecast_province(np.asarray(counts, float), months).assign(province=province)

    made = series.mapInPandas(ahead, "ahead int, forecast double, low double, high double, error double, last_year_error double, province long")
    return made.select(F.col("province").alias("org_unit_id"), F.add_months(F.lit(end), F.col("ahead")).alias("month"),
                       "forecast", "low", "high", "error", "last_year_error")
