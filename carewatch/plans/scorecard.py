"""Registrations, targets and reporting of every unit and month, recounted from the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import add_months, first_of_month
from carewatch.functions.values import percent, stored_number
from carewatch.operators.events import with_enrollment
from carewatch.operators.subtrees import number_subtrees, subtree_totals
from carewatch.plans.tree import unit_paths
from carewatch.sources.tables import Tables

TARGET_INPUT = "prior_year_first_visits"


def target_rate(day: Column) -> Column:
    """Share of last year's first visits that was the target on a day; zero outside the rate schedule."""
    rate = F.lit("0").cast("decimal(6,4)")
    for first, last, value in C.TARGET_RATES:
        inside = (F.lit(True) if first is None else day >= F.lit(first)) & (F.lit(True) if last is None else day <= F.lit(last))
        rate = F.when(inside, F.lit(value).cast("decimal(6,4)")).otherwise(rate)
    return rate


def unit_scorecard(t: Tables, p: Params, start: dt.date = C.REPORT_START) -> DataFrame:
    """Every unit and month against its target, the month before and the year before.

    Figures cover the unit and all units below it. Registrations and targets are summed per unit and
    month first; subtree sums are then differences of running totals over the numbered tree, so no
    fact is copied to its ancestors. Every unit has a row per month from ``start`` to the month before
    ``as_of``'s. ``previous_month`` and ``prior_year`` are null where they lie before ``start``.
    """
    end = first_of_month(p.as_of)
    month = F.trunc(F.to_date("event_ts"), "month").alias("month")
    registered = (with_enrollment(t.events([C.REGISTRATION], start, end, cols=("event_id", "enrollment_id", "org_unit_id", "event_ts")),
                                  t.enrollments)
                  .groupBy("org_unit_id", month).agg(F.count(F.lit(1)).alias("registrations")))
    day = F.col("period_start")
    wanted = t.metric_values.where((F.col("metric") == TARGET_INPUT) & (day >= F.lit(start)) & (day < F.lit(end)))
    targets = (wanted.select("org_unit_id", F.trunc("period_start", "month").alias("month"),
                             (stored_number("value").cast("decimal(24,10)") * target_rate(day)).alias("target"))
               .groupBy("org_unit_id", "month").agg(F.sum("target").cast("decimal(30,10)").alias("target")))
    months = F.sequence(F.lit(start), F.lit(add_months(end, -1)), F.expr("interval 1 month"))
    units = t.derived("subtrees", lambda tt: number_subtrees(tt.org_units))
    grid = (units.select("*", F.explode(months).alias("month"))
            .join(registered, ["org_unit_id", "month"], "left").join(targets, ["org_unit_id", "month"], "left")
            .select("org_unit_id", "first", "last", "month", F.coalesce("registrations", F.lit(0)).alias("registrations"),
                    F.coalesce("target", F.lit(0).cast("decimal(30,10)")).alias("target")))
    by_month = Window.partitionBy("org_unit_id").orderBy("month")
    this_year = (Window.partitionBy("org_unit_id", F.year("month")).orderBy("month")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return subtree_totals(grid, ["month"], ["registrations", "target"]).select(
        "org_unit_id", "month", F.col("registrations").cast("long").alias("registrations"), F.col("target").cast("double").alias("target"),
        percent(F.col("registrations"), F.col("target"), 1).alias("achievement"),
        F.lag("registrations").over(by_month).cast("long").alias("previous_month"),
        F.lag("registrations", 12).over(by_month).cast("long").alias("prior_year"),
        F.sum("registrations").over(this_year).cast("long").alias("year_to_date"))


def antenatal_reporting_rates(t: Tables, p: Params, start: dt.date = C.REPORT_START) -> DataFrame:
    """Share of each district's open facilities that sent each antenatal input, per month.

    A facility is expected from the first whole month after it opened and not at all once closed. It
    has reported if a stored value of the month reads as a number. Stored rows are reduced to one per
    facility, month and input before they meet the expected facilities, and only districts, months and
    inputs with an expected facility have a row.
    """
    end = first_of_month(p.as_of)
    inputs = t.metric_catalog.where("family = 'antenatal_inputs'").select("metric").distinct()
    facilities = (unit_paths(t).where("depth = 5").select("org_unit_id", F.col("l3").alias("district"))
                  .join(t.org_units.where("not closed").select("org_unit_id", "opened"), "org_unit_id"))
    months = F.sequence(F.lit(start), F.lit(add_months(end, -1)), F.expr("interval 1 month"))
    expected = (facilities.select("org_unit_id", "district", "opened", F.explode(months).alias("month"))
                .where("opened <= month").crossJoin(F.broadcast(inputs)))
    day = F.col("period_start")
    sent = (t.metric_values.where((day >= F.lit(start)) & (day < F.lit(end)) & stored_number("value").isNotNull())
            .join(F.broadcast(inputs), "metric", "left_semi")
            .select("org_unit_id", "metric", F.trunc("period_start", "month").alias("month"), F.lit(1).alias("sent")).distinct())
    counts = (expected.join(sent, ["org_unit_id", "metric", "month"], "left")
              .groupBy(F.col("district").alias("org_unit_id"), "month", "metric")
              .agg(F.count(F.lit(1)).alias("expected"), F.count("sent").alias("reported")))
    return counts.select("*", percent(F.col("reported"), F.col("expected"), 1).alias("rate"))
