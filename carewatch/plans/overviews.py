"""One-row overviews and freshness summaries over the raw events and stored facts.

Scalars are computed as global aggregates (partial on the map side) and merged into one row by a
union and a final aggregate, never by joining single-row frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import add_months, first_of_month, in_window, month_key, month_name
from carewatch.functions.values import NUMBER
from carewatch.operators.ordering import combine_rows
from carewatch.plans.reports import stored, tree_of
from carewatch.sources.tables import Tables


def _latest_before(events: DataFrame, stage: str, as_of: dt.date, name: str) -> DataFrame:
    """Latest day of ``stage`` strictly before ``as_of``, or the floor date: one row, one column."""
    ev = events.filter((F.col("stage") == stage) & in_window("event_ts", None, as_of))
    return ev.groupBy().agg(F.coalesce(F.max(F.to_date("event_ts")), F.lit(C.FRESHNESS_FLOOR)).alias(name))


def national_overview(t: Tables, p: Params) -> DataFrame:
    """Cumulative programme totals and the date of the latest registration, as one row."""
    stages = {C.REGISTRATION: "registrations", C.CHW_IDENTIFICATION: "chw_identifications",
              C.PUBLIC_SUBSCRIPTION: "public_subscriptions", C.SERVICE_RATING: "ratings"}
    ev = t.events(stages, C.MOTHER_START, p.as_of,
                         cols=("event_id", "stage", "org_unit_id", "event_ts"))
    counts = ev.groupBy().agg(*[F.count_if(F.col("stage") == s).cast("bigint").alias(n) for s, n in stages.items()])
    facilities = tree_of(t).filter(F.col("depth") == 5).select("org_unit_id")
    active = (ev.filter(F.col("stage") == C.REGISTRATION).select("org_unit_id").distinct()
              .join(facilities, "org_unit_id", "inner")
              .groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("active_facilities")))
    phones = (t.person_attributes.filter((F.col("attribute") == "phone") & F.col("value").isNotNull())
              .groupBy().agg(F.count_distinct("value").cast("bigint").alias("unique_phones")))
    opt_outs = (stored(t, ["opt_outs_total"], before=p.as_of)
                .groupBy().agg(F.coalesce(F.sum("num"), F.lit(0)).cast("double").alias("opt_outs")))
    latest = _latest_before(t.program_events, C.REGISTRATION, p.as_of, "latest_day")
    return combine_rows(counts, active, phones, opt_outs, latest).select(
        "registrations", "chw_identifications", "public_subscriptions", "ratings", "active_facilities",
        "unique_phones", "opt_outs", "latest_day")


def nurse_overview(t: Tables, p: Params) -> DataFrame:
    """Nurse registrations by tier, their sum, opt-outs and reason totals over the last five years."""
    start = dt.date(p.as_of.year - 5, 1, 1)
    tiers = {"national": "nurse_registrations_national", "provincial": "nurse_registrations_provincial",
             "facility": "nurse_registrations_facility", "opt_outs": "nurse_opt_outs"}
    reasons = {f"reason_{code}": "nurse_opt_outs_" + C.series_name(label)
               for code, label in C.NURSE_OPT_OUT_REASONS.items()}
    wanted = {**tiers, **reasons}
    facts = stored(t, wanted.values(), start=start, before=p.as_of)
    sums = facts.groupBy().agg(*[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("num"))), F.lit(0))
                                 .cast(NUMBER).alias(name) for name, m in wanted.items()])
    sums = sums.withColumn("total", F.col("national") + F.col("provincial") + F.col("facility"))
    latest = _latest_before(t.program_events, C.NURSE_REGISTRATION, p.as_of, "latest_day")
    cols = ["national", "provincial", "facility", "total", "opt_outs"] + list(reasons)
    merged = combine_rows(sums.select(*[F.col(c).cast("double").alias(c) for c in cols]), latest)
    return merged.select(*cols, "latest_day")


def data_freshness(t: Tables, p: Params) -> DataFrame:
    """Per reported stage: latest day before ``as_of`` (or the floor date) and events dated later."""
    ev = t.events(C.REPORTED_STAGES, require_time=True,
                         cols=("event_id", "stage", "event_ts"))
    before = F.col("event_ts") < F.lit(p.as_of.isoformat()).cast("timestamp_ntz")
    agg = ev.groupBy("stage").agg(F.max(F.when(before, F.col("day"))).alias("latest_day"),
                                  F.count_if(~before).cast("bigint").alias("later_events"))
    stages = t.spark.createDataFrame([(s,) for s in C.REPORTED_STAGES], "stage string")
    return stages.join(agg, "stage", "left").select(
        "stage", F.coalesce(F.col("latest_day"), F.lit(C.FRESHNESS_FLOOR)).alias("latest_day"),
        F.coalesce(F.col("later_events"), F.lit(0)).cast("bigint").alias("later_events"))


def unique_phones(t: Tables) -> DataFrame:
    """Distinct phone values and phone holders, over everyone and per programme."""
    phones = (t.person_attributes.filter((F.col("attribute") == "phone") & F.col("value").isNotNull())
              .select("entity_id", "value"))
    programmes = (t.enrollments.filter(F.col("entity_id").isNotNull())
                  .select("entity_id", F.col("program").alias("scope")).distinct())
    scoped = (phones.select(F.lit("all").alias("scope"), "entity_id", "value")
              .unionByName(phones.join(programmes.filter(F.col("scope").isin("mother", "nurse")), "entity_id", "inner")
                           .select("scope", "entity_id", "value")))
    agg = scoped.groupBy("scope").agg(F.count_distinct("value").alias("phones"),
                                      F.count_distinct("entity_id").alias("people"))
    scopes = t.spark.createDataFrame([("all",), ("mother",), ("nurse",)], "scope string")
    return scopes.join(agg, "scope", "left").select(
        "scope", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("phones", "people")])


def active_facilities(t: Tables, p: Params) -> DataFrame:
    """Facilities by the month of their first registration, and the running total.

    The running total is a window over the per-month counts, which hold one row per month.
    """
    regs = t.events([C.REGISTRATION], None, p.as_of, cols=("event_id", "org_unit_id", "event_ts"))
    first = regs.groupBy("org_unit_id").agg(F.min("day").alias("first_day"))
    facilities = tree_of(t).filter(F.col("depth") == 5).select("org_unit_id")
    per_month = (first.join(facilities, "org_unit_id", "inner")
                 .groupBy(F.trunc("first_day", "month").alias("month"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("new_facilities")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select("month", "new_facilities",
                            F.sum("new_facilities").over(running).cast("bigint").alias("active_facilities"))


def report_months(t: Tables, p: Params, start: dt.date = C.REPORT_START, include_current: bool = False) -> DataFrame:
    """Report months from ``start``'s month to the month before ``as_of``'s (or to it), with period ids."""
    first = first_of_month(start)
    current = first_of_month(p.as_of)
    last = current if include_current else add_months(current, -1)
    periods = (t.periods.filter(F.col("period_type") == C.MONTH)
               .groupBy(F.col("period_start").alias("month")).agg(F.min("period_id").alias("period_id")))
    if last < first:
        months = periods.limit(0).select("month")
    else:
        months = t.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
                                         .alias("month"))
    return months.join(periods, "month", "left").select(
        "month", month_key("month").alias("key"), month_name("month").alias("month_name"),
        (F.col("month") == F.lit(current)).alias("partial"), F.col("period_id").cast("bigint"))


def silent_facilities(t: Tables, p: Params, months: int = 3) -> DataFrame:
    """Facilities that registered mothers before but none in the last ``months`` whole months.

    Months are counted back from ``as_of``'s month, which is left out as partial. Returns the
    facility, its stored name, the day of its last registration before ``as_of`` and the number
    of whole months since the month of that day.
    """
    current = first_of_month(p.as_of)
    quiet_from = add_months(current, -months)
    regs = t.events([C.REGISTRATION], None, p.as_of, cols=("event_id", "org_unit_id", "event_ts"))
    day = F.col("day")
    last = (regs.groupBy("org_unit_id")
            .agg(F.max("day").alias("last_registration"), F.min("day").alias("first_registration"),
                 F.count_if((day >= F.lit(quiet_from)) & (day < F.lit(current))).alias("recent")))
    facilities = tree_of(t).filter(F.col("depth") == 5).select("org_unit_id", "name")
    return (last.filter((F.col("first_registration") < F.lit(quiet_from)) & (F.col("recent") == 0))
            .join(facilities, "org_unit_id", "inner")
            .select("org_unit_id", "name", "last_registration",
                    F.greatest(F.lit(0), F.lit(current.year * 12 + current.month) - F.year("last_registration") * 12
                               - F.month("last_registration") - 1).cast("int").alias("months_silent")))
