"""The daily metric families: events turned into facts per metric, org unit and day.

Every family returns the fact layout (metric, category, period_type, period_start, org_unit_id,
value) with one row per key and no zero rows, ready to be merged into the store. Each one reads
only the stages and fields it needs, so filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params, series_name
from carewatch.functions.dates import month_index, offset_in_month, parse_iso_date, in_window
from carewatch.functions.values import decode, stored_number
from carewatch.operators.events import (single_values, with_enrollment,
                                        with_person)
from carewatch.operators.pairs import crowded_enrollments, lag_counts, per_enrollment_counts
from carewatch.operators.tally import daily_tally
from carewatch.plans.tree import unit_paths
from carewatch.sources.tables import Tables


def _stage_metric(mapping: dict[str, str]):
    return decode(F.col("stage"), mapping)


def signups(t: Tables, p: Params, full_history: bool = False) -> DataFrame:
    """Registrations, CHW identifications and public subscriptions per unit and day.

    Counts distinct events whose enrollment exists, with ``as_of - days <= event_ts < as_of``, or
    every event before ``as_of`` with ``full_history``.
    """
    lower = None if full_history else p.window_start
    ev = t.events(C.SIGNUP_METRICS, lower, p.as_of,
                  cols=("event_id", "enrollment_id", "stage", "org_unit_id", "event_ts"))
    # Counted per enrollment first: an enrollment with many events is one row per unit and day
    # before it meets the enrollment table.
    per_enrollment = ev.groupBy("enrollment_id", "stage", "org_unit_id", "day").agg(F.count(F.lit(1)).alias("n"))
    kept = with_enrollment(per_enrollment, t.enrollments)
    return daily_tally(kept, _stage_metric(C.SIGNUP_METRICS), weight=F.col("n"))


def _registrations_in_window(t: Tables, p: Params) -> DataFrame:
    return t.events([C.REGISTRATION], p.window_start, p.as_of,
                           cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))


def _subscriptions(t: Tables) -> DataFrame:
    return (t.events(C.CHANNELS, require_time=True,
                            cols=("event_id", "enrollment_id", "stage", "event_ts"))
            .select("enrollment_id", decode(F.col("stage"), C.CHANNELS).alias("channel"), "event_ts"))


def conversions(t: Tables, p: Params) -> DataFrame:
    """Registration-subscription pairs in one enrollment, at the registration's unit and day.

    Only the registration is windowed; the subscription may be at any (non-null) time. The pair
    count is (registrations per enrollment, unit and day) x (subscriptions per enrollment and
    channel), so pairs are counted without being listed.
    """
    regs = (_registrations_in_window(t, p)
            .groupBy("enrollment_id", "org_unit_id", "day").agg(F.count(F.lit(1)).alias("r")))
    subs = per_enrollment_counts(_subscriptions(t), "channel")
    joined = regs.join(subs, "enrollment_id", "inner")
    return daily_tally(joined, F.concat(F.col("channel"), F.lit("_conversions")),
                       weight=F.col("r") * F.col("n"))


def conversion_lags(t: Tables, p: Params) -> DataFrame:
    """Conversion pairs split by whole months from the subscription to the registration.

    Bands: under 1 (``m0``, negative lags included), 1, 2 and 3 or more (``m3plus``). With
    ``n_k`` the subscriptions at least ``k`` months before a registration and ``n_0`` all of them,
    the bands are ``n_0 - n_1``, ``n_1 - n_2``, ``n_2 - n_3`` and ``n_3``, also after summing each
    ``n_k`` per unit and day.

    Each band counts registrations from its own window start (``Params.lag_band_days``, by
    default the run's lookback for all): registrations are read from the earliest start and each
    band's days are kept from its own start.
    """
    channels = list(C.CHANNELS.values())
    bands = ["m0", "m1", "m2", "m3plus"]
    band_start = {b: p.band_window_start(b) for b in bands}
    regs = (t.events([C.REGISTRATION], min(band_start.values()), p.as_of,
                     cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
            .select("enrollment_id", "org_unit_id", "day", F.col("event_ts").alias("ts")))
    subs = _subscriptions(t).withColumnRenamed("event_ts", "ts")
    crowded = crowded_enrollments(t.program_events.filter(F.col("stage").isin(C.REGISTRATION, *C.CHANNELS)))
    counts = lag_counts(regs, subs, channels, crowded)

    # One wide row per unit and day is summed, not one per metric, so few rows move.
    sums = (counts.filter(" + ".join(f"n_{ch}" for ch in channels) + " > 0").groupBy("org_unit_id", "day")
            .agg(*[F.sum(F.when(F.col("k") == k, F.col(f"n_{ch}")).otherwise(0)).alias(f"{ch}_{k}")
                   for ch in channels for k in range(len(bands))]))
    values = []
    for ch in channels:
        for k, band in enumerate(bands):
            value = F.col(f"{ch}_{k}") - (F.col(f"{ch}_{k + 1}") if k + 1 < len(bands) else F.lit(0))
            values.append(F.struct(F.lit(f"{ch}_conversions_{band}").alias("metric"),
                                   F.when(F.col("day") >= F.lit(band_start[band]), value).alias("value")))
    return (sums.select("org_unit_id", "day", F.explode(F.array(*values)).alias("b")).filter("b.value > 0")
            .select("b.metric", F.lit(C.DEFAULT_CATEGORY).alias("category"), F.lit(C.DAY).alias("period_type"),
                    F.col("day").alias("period_start"), "org_unit_id", F.col("b.value").cast("bigint").alias("value")))


def _registrations_with(t: Tables, p: Params, fld: str, start: dt.date) -> DataFrame:
    ev = t.events([C.REGISTRATION], start, p.as_of,
                         cols=("event_id", "org_unit_id", "event_ts"))
    vals = single_values(t.event_values, [fld], ev).select(
        "event_id", parse_iso_date(F.col(fld)).alias("value_date"))
    return ev.join(vals, "event_id", "inner").filter(F.col("value_date").isNotNull())


def gestation_bands(t: Tables, p: Params) -> DataFrame:
    """Registrations banded by days from the event to the due date.

    ``d <= 146`` low, ``147..244`` middle, ``>= 245`` high. All bands count from the programme
    start; low and middle also need the event inside the lookback window.
    """
    ev = _registrations_with(t, p, "due_date", C.MOTHER_START)
    d = F.datediff("value_date", "day")
    in_days = F.col("event_ts") >= F.lit(p.window_start.isoformat()).cast("timestamp_ntz")
    metric = (F.when((d <= 146) & in_days, F.lit("gestation_low"))
              .when((d >= 147) & (d <= 244) & in_days, F.lit("gestation_mid"))
              .when(d >= 245, F.lit("gestation_high")))
    return daily_tally(ev, metric)


def age_cohorts(t: Tables, p: Params) -> DataFrame:
    """Registrations banded by the mother's age in days at the event (a cut belongs to the older band)."""
    ev = _registrations_with(t, p, "birth_date", p.window_start_from(C.MOTHER_START))
    a = F.datediff("day", "value_date")
    metric = None
    for name, lower in reversed(C.AGE_BANDS):
        cond = F.lit(True) if lower is None else a >= lower
        metric = F.when(cond, F.lit(name)) if metric is None else metric.when(cond, F.lit(name))
    return daily_tally(ev.filter(a.isNotNull()), metric)


def antenatal_targets(t: Tables, p: Params, lookback_days: int | None = None) -> DataFrame:
    """Targets from stored antenatal-visit inputs multiplied by the rate in force on the period start.

    Inputs from ``as_of - lookback`` on (``None`` lookback reads all history); rates are exact
    decimals and the product is not rounded. Periods outside every rate band give no row.
    """
    lookback = p.target_lookback_days if lookback_days is None else lookback_days
    mv = t.metric_values.filter(F.col("metric").isin(list(C.ANTENATAL_INPUTS)))
    if lookback is not None:
        mv = mv.filter(F.col("period_start") >= F.lit(p.as_of - dt.timedelta(days=lookback)))
    rate = None
    for lo, hi, r in C.TARGET_RATES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("period_start") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("period_start") <= F.lit(hi))
        val = F.lit(r).cast("decimal(6,4)")
        rate = F.when(cond, val) if rate is None else rate.when(cond, val)
    num = stored_number("value")
    return (mv.select(F.concat(F.lit("target_"), F.col("metric")).alias("metric"),
                      F.lit(C.DEFAULT_CATEGORY).alias("category"), "period_type", "period_start",
                      "org_unit_id", (num.cast("decimal(28,10)") * rate).cast("double").alias("value"))
            .filter(F.col("value").isNotNull()))


def service_ratings(t: Tables, p: Params) -> DataFrame:
    """Answers per rating question (the metric) and satisfaction level (the category)."""
    ev = t.events([C.SERVICE_RATING], p.window_start_from(C.MOTHER_START),
                         p.as_of, cols=("event_id", "org_unit_id", "event_ts"))
    vals = single_values(t.event_values, C.RATING_FIELDS, ev)
    answers = F.array(*[F.struct(F.lit(f).alias("metric"), decode(F.col(f), C.RATING_LEVELS).alias("category"))
                        for f in C.RATING_FIELDS])
    rows = (ev.join(vals, "event_id", "inner")
            .select("org_unit_id", "day", F.explode(answers).alias("a"))
            .select("org_unit_id", "day", "a.metric", "a.category"))
    return daily_tally(rows, F.col("metric"), category=F.col("category"))


def _reason_codes(fld: str, mapping: dict[str, str], prefix: str, labels_too: bool = False):
    """Metric name from a reason field holding a code (or, if allowed, its exact label)."""
    named = {code: prefix + series_name(label) for code, label in mapping.items()}
    if labels_too:
        named.update({label: prefix + series_name(label) for label in mapping.values()})
    return decode(F.col(fld), named)


def opt_outs_with_reason(t: Tables, p: Params) -> DataFrame:
    """Opt-outs in the window with a single valid reason: (event_id, enrollment_id, org_unit_id, event_ts, day, reason)."""
    ev = t.events([C.OPT_OUT], p.window_start, p.as_of,
                         cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
    vals = single_values(t.event_values, ["opt_out_reason"], ev)
    return (ev.join(vals, "event_id", "inner")
            .select("event_id", "enrollment_id", "org_unit_id", "event_ts", "day",
                    decode(F.col("opt_out_reason"), {k: series_name(v) for k, v in C.OPT_OUT_REASONS.items()})
                    .alias("reason"))
            .filter(F.col("reason").isNotNull()))


def opt_out_reasons(t: Tables, p: Params, attribute: str | None = None) -> DataFrame:
    """Opt-outs per reason and in total, each weighted by the person's attribute rows.

    The platform's count joins every attribute row of the person, so an opt-out counts once per
    row (zero times without any); with ``attribute`` only rows of that attribute count. The rows
    per person are counted first, so the join never fans out.
    """
    attrs = t.person_attributes
    if attribute is not None:
        attrs = attrs.filter(F.col("attribute") == attribute)
    per_person = attrs.groupBy("entity_id").agg(F.count(F.lit(1)).alias("w"))
    ev = with_person(opt_outs_with_reason(t, p), t.enrollments)
    weighted = ev.join(per_person, "entity_id", "inner")
    rows = weighted.select("org_unit_id", "day", "w",
                           F.explode(F.array(F.concat(F.lit("opt_outs_"), F.col("reason")),
                                             F.lit("opt_outs_total"))).alias("metric"))
    return daily_tally(rows, F.col("metric"), weight=F.col("w"))


def attributed_opt_outs(t: Tables, p: Params) -> DataFrame:
    """Opt-outs dated by the opt-out but credited to each signup event of the enrollment.

    Origins are registration (``registered``), CHW (``chw``) and public (``public``) events at any
    time; CHW and public origins count only in enrollments that never registered. Opt-outs per
    (enrollment, reason, day) are joined with origins per (enrollment, kind, unit).
    """
    outs = (opt_outs_with_reason(t, p)
            .groupBy("enrollment_id", "reason", "day").agg(F.count(F.lit(1)).alias("o")))
    origin_kind = {C.REGISTRATION: "registered", **C.CHANNELS}
    origins = (t.events(origin_kind, cols=("event_id", "enrollment_id", "stage", "org_unit_id"))
               .select("enrollment_id", "org_unit_id", decode(F.col("stage"), origin_kind).alias("kind")))
    registered = origins.filter(F.col("kind") == "registered").select("enrollment_id").distinct()
    kept = origins.filter(F.col("kind") == "registered").unionByName(
        origins.filter(F.col("kind") != "registered").join(registered, "enrollment_id", "left_anti"))
    per_origin = kept.groupBy("enrollment_id", "kind", "org_unit_id").agg(F.count(F.lit(1)).alias("g"))
    pairs = outs.join(per_origin, "enrollment_id", "inner")
    rows = pairs.select("org_unit_id", "day", (F.col("o") * F.col("g")).alias("w"),
                        F.explode(F.array(F.concat_ws("_", "kind", F.lit("opt_outs"), "reason"),
                                          F.concat_ws("_", "kind", F.lit("opt_outs"), F.lit("total")))).alias("metric"))
    return daily_tally(rows, F.col("metric"), weight=F.col("w"))


def helpdesk_feedback(t: Tables, p: Params) -> DataFrame:
    """Helpdesk compliments and complaints by the lower-cased, untrimmed prefix of their type."""
    ev = t.events([C.HELPDESK], p.window_start, p.as_of,
                         cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
    vals = single_values(t.event_values, ["helpdesk_type"], ev)
    ev = with_enrollment(ev, t.enrollments)
    kind = F.lower(F.col("helpdesk_type"))
    metric = None
    for prefix, name in C.HELPDESK_PREFIXES:
        cond = kind.startswith(prefix)
        metric = F.when(cond, F.lit(name)) if metric is None else metric.when(cond, F.lit(name))
    rows = ev.join(vals, "event_id", "inner")
    return daily_tally(rows, metric)


def first_nurse_registrations(t: Tables, p: Params) -> DataFrame:
    """The counted first registration of each nurse key: (nurse_key, event_id, org_unit_id, day).

    Candidates are nurse registrations with an existing enrollment whose person holds the key.
    Per key the lowest event id wins before any date test; it counts only if dated from the
    nurse programme start and before ``as_of``. ``min_by`` aggregates partially on the map side,
    so a key shared by many events is reduced before the shuffle.
    """
    ev = t.events([C.NURSE_REGISTRATION],
                         cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
    ev = with_person(ev, t.enrollments)
    keys = (t.person_attributes.filter((F.col("attribute") == "nurse_key") & F.col("value").isNotNull())
            .select("entity_id", F.col("value").alias("nurse_key")).distinct())
    cand = ev.join(keys, "entity_id", "inner")
    first = (cand.groupBy("nurse_key")
             .agg(F.min_by(F.struct("event_id", "org_unit_id", "event_ts"), F.col("event_id")).alias("e"))
             .select("nurse_key", "e.event_id", "e.org_unit_id", "e.event_ts"))
    return (first.filter(in_window("event_ts", C.NURSE_START, p.as_of))
            .withColumn("day", F.to_date("event_ts")))


def nurse_registrations(t: Tables, p: Params, first: DataFrame | None = None) -> DataFrame:
    """First registrations per nurse key at the registering unit (ignores the lookback).

    ``first`` takes rows of ``first_nurse_registrations`` that several series share.
    """
    return daily_tally(first_nurse_registrations(t, p) if first is None else first, "nurse_registrations")


def nurse_registrations_by_tier(t: Tables, p: Params, paths: DataFrame | None = None,
                                first: DataFrame | None = None) -> DataFrame:
    """First nurse registrations at national (depth 1) and facility (depth 5) units."""
    paths = unit_paths(t) if paths is None else paths
    first = first_nurse_registrations(t, p) if first is None else first
    regs = first.join(paths.select("org_unit_id", "depth"), "org_unit_id", "inner")
    metric = (F.when(F.col("depth") == 1, F.lit("nurse_registrations_national"))
              .when(F.col("depth") == 5, F.lit("nurse_registrations_facility")))
    return daily_tally(regs, metric)


def nurse_registrations_provincial(t: Tables, p: Params, paths: DataFrame | None = None,
                                   first: DataFrame | None = None) -> DataFrame:
    """First nurse registrations at depths 2-4, credited to their depth-2 ancestor."""
    paths = unit_paths(t) if paths is None else paths
    first = first_nurse_registrations(t, p) if first is None else first
    regs = (first
            .join(paths.filter(F.col("depth").between(2, 4)).select("org_unit_id", "l2"), "org_unit_id", "inner"))
    return daily_tally(regs, "nurse_registrations_provincial", unit="l2")


def _nurse_opt_out_events(t: Tables, p: Params) -> DataFrame:
    ev = t.events([C.NURSE_OPT_OUT], p.window_start, None,
                         cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
    return ev


def nurse_opt_outs(t: Tables, p: Params) -> DataFrame:
    """Opt-outs of people holding a nurse key, from the window start with no upper bound."""
    holders = (t.person_attributes.filter((F.col("attribute") == "nurse_key") & F.col("value").isNotNull())
               .select("entity_id").distinct())
    ev = with_person(_nurse_opt_out_events(t, p), t.enrollments).join(holders, "entity_id", "left_semi")
    return daily_tally(ev, "nurse_opt_outs")


def nurse_opt_out_reasons(t: Tables, p: Params) -> DataFrame:
    """Nurse opt-outs per reason, given as a code or its exact, case-sensitive label."""
    ev = _nurse_opt_out_events(t, p)
    vals = single_values(t.event_values, ["nurse_opt_out_reason"], ev)
    rows = with_enrollment(ev, t.enrollments).join(vals, "event_id", "inner")
    return daily_tally(rows, _reason_codes("nurse_opt_out_reason", C.NURSE_OPT_OUT_REASONS,
                                           "nurse_opt_outs_", labels_too=True))


FAMILIES = {
    "signups": signups,
    "conversions": conversions,
    "conversion_lags": conversion_lags,
    "gestation_bands": gestation_bands,
    "targets": antenatal_targets,
    "age_cohorts": age_cohorts,
    "service_ratings": service_ratings,
    "opt_outs": opt_out_reasons,
    "attributed_opt_outs": attributed_opt_outs,
    "helpdesk_feedback": helpdesk_feedback,
    "nurse_registrations": nurse_registrations,
    "nurse_registrations_by_tier": nurse_registrations_by_tier,
    "nurse_registrations_provincial": nurse_registrations_provincial,
    "nurse_opt_outs": nurse_opt_outs,
    "nurse_opt_out_reasons": nurse_opt_out_reasons,
}
