"""Reports that read the raw event log: listings, monthly complaint tables and response times.

Events are reduced first (distinct ids, a semi-join on the field predicate, counts per unit and
month) and only then joined with the org tree, which is a dimension of units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import (MONTH_NAMES, add_months, first_of_month, month_name, parse_response_time,
                                       response_days, whole_months)
from carewatch.functions.values import decode, percent
from carewatch.operators.analysis import in_periods
from carewatch.operators.events import contains_ci, events_with_value_matching, single_values
from carewatch.operators.ordering import number_rows
from carewatch.plans.metrics import opt_outs_with_reason, service_ratings
from carewatch.plans.reports import subtree, tree_of
from carewatch.sources.tables import Tables

HELPDESK_FIELDS = ("helpdesk_category", "helpdesk_message", "helpdesk_type", "helpdesk_operator")


def level_names(t: Tables) -> DataFrame:
    """Per unit, the stored names of the units at depths 1-5 of its chain (null below its depth)."""
    def build(tt: Tables) -> DataFrame:
        tree = tree_of(tt)
        names = tt.org_units.select(F.col("org_unit_id").alias("anc"), F.col("name").alias("anc_name")).dropDuplicates(["anc"])
        exploded = (tree.filter(F.col("path").isNotNull())
                    .select("org_unit_id", F.posexplode("path").alias("pos", "anc"))
                    .join(names, "anc", "left"))
        wide = exploded.groupBy("org_unit_id").pivot("pos", list(range(5))).agg(F.first("anc_name"))
        return wide.select("org_unit_id", *[F.col(str(i)).alias(f"level{i + 1}_name") for i in range(5)])
    return t.derived("level_names", build)


def _kind_events(t: Tables, word: str) -> DataFrame:
    """Events whose helpdesk type contains ``word`` case-insensitively (any of its values)."""
    return events_with_value_matching(t.event_values, "helpdesk_type", contains_ci(word))


def _helpdesk(t: Tables, start: dt.date | None, end: dt.date | None, require_time: bool = True,
              root: int | None = None) -> DataFrame:
    ev = t.events([C.HELPDESK], start, end, require_time=require_time, cols=("event_id", "org_unit_id", "event_ts"))
    return ev if root is None else ev.join(subtree(t, root), "org_unit_id", "left_semi")


def _answered(t: Tables) -> DataFrame:
    """Events with exactly one distinct non-null response date, parsed: (event_id, response_ts)."""
    rows = t.event_values.filter(F.col("field") == "response_date")
    one = (rows.groupBy("event_id").agg(F.count_distinct("value").alias("n"), F.min("value").alias("value"))
           .filter(F.col("n") == 1))
    return one.select("event_id", parse_response_time("value").alias("response_ts")).filter(
        F.col("response_ts").isNotNull())


def helpdesk_listing(t: Tables, p: Params, kind: str = "compliment", start: dt.date = C.MOTHER_START,
                     root: int | None = None, periods: list[str] | None = None) -> DataFrame:
    """Numbered helpdesk events of a kind with their fields and response time in days.

    ``root`` keeps the events of that unit and the units below it. ``periods`` (``yyyy`` or
    ``yyyyMM`` texts) replaces the range from ``start`` to ``as_of``'s month.
    """
    if periods is None:
        ev = _helpdesk(t, start, first_of_month(p.as_of), root=root)
    else:
        ev = _helpdesk(t, None, None, root=root).filter(in_periods("event_ts", periods))
    ev = ev.join(_kind_events(t, kind), "event_id", "left_semi")
    fields = single_values(t.event_values, HELPDESK_FIELDS + ("response_date",), ev)
    names = t.org_units.select("org_unit_id", F.col("name").alias("unit_name")).dropDuplicates(["org_unit_id"])
    rows = (ev.join(fields, "event_id", "left").join(names, "org_unit_id", "left")
            .select("event_id", "event_ts", F.col("day").alias("event_date"), "unit_name", *HELPDESK_FIELDS,
                    response_days("event_ts", parse_response_time("response_date")).alias("response_days")))
    numbered = number_rows(rows, ["event_ts", "event_id"])
    return numbered.select("row_no", "event_id", "event_date", "unit_name", *HELPDESK_FIELDS, "response_days")


def complaints_pivot(t: Tables, p: Params) -> DataFrame:
    """Complaint events of the twelve months before ``as_of``'s month by province, district, year and month."""
    end = first_of_month(p.as_of)
    ev = _helpdesk(t, add_months(end, -12), end).join(_kind_events(t, "complaint"), "event_id", "left_semi")
    per_unit = ev.groupBy("org_unit_id", F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    tree = tree_of(t).select("org_unit_id", "l2", "l3")
    names = t.org_units.select(F.col("org_unit_id").alias("u"), F.col("name")).dropDuplicates(["u"])
    placed = (per_unit.join(tree, "org_unit_id", "left")
              .join(names.withColumnRenamed("u", "l2").withColumnRenamed("name", "province"), "l2", "left")
              .join(names.withColumnRenamed("u", "l3").withColumnRenamed("name", "district"), "l3", "left"))
    return (placed.groupBy("province", "district", F.year("month").cast("int").alias("year"),
                           F.month("month").cast("int").alias("month"))
            .agg(F.sum("n").cast("bigint").alias("complaints"))
            .withColumn("month_name", month_name(F.make_date("year", "month", F.lit(1))))
            .select("province", "district", "year", "month", "month_name", "complaints")
            .orderBy(F.col("province").asc_nulls_first(), F.col("district").asc_nulls_first(), "year", "month"))


PLACES = {"province": "l2", "district": "l3", "subdistrict": "l4", "facility": "l5"}
DATES = {"year": lambda day: F.date_format(day, "yyyy"), "month": lambda day: F.date_format(day, "yyyy-MM"),
         "month_name": month_name}
FIELDS = {"category": "helpdesk_category", "operator": "helpdesk_operator"}
MOST_COLUMNS = 1000


def helpdesk_crosstab(t: Tables, p: Params, rows=("province", "district"), columns: str = "month_name", agg: str = "avg",
                      kind: str = "complaint", months: int = 12, periods: list[str] | None = None) -> DataFrame:
    """Helpdesk events of a kind crossed by any two sets of axes.

    Axes are places (province, district, subdistrict, facility, by name), dates (year, month, month_name)
    and fields (category, operator). Cells hold the number of events (``agg="count"``) or the avg, min,
    max or sum of their response days; a cell without any is null. Rows count over the last ``months``
    whole months, or over ``periods`` (``yyyy`` or ``yyyyMM`` texts). Column names are the values of
    ``columns`` in calendar or text order, ``none`` where it is missing; more than ``MOST_COLUMNS`` raise.
    """
    axes = [*rows, columns]
    unknown = [a for a in axes if a not in PLACES and a not in DATES and a not in FIELDS]
    if unknown:
        raise ValueError(f"unknown axes: {', '.join(unknown)}")
    end = first_of_month(p.as_of)
    ev = _helpdesk(t, add_months(end, -months), end) if periods is None else _helpdesk(t, None, None).filter(in_periods("event_ts", periods))
    ev = ev.join(_kind_events(t, kind), "event_id", "left_semi")
    ev = ev.join(single_values(t.event_values, [*FIELDS.values(), "response_date"], ev), "event_id", "left")
    names = level_names(t)
    placed = ev.join(names, "org_unit_id", "left").select(
        *[F.col(f"level{level[1]}_name").alias(a) for a, level in PLACES.items() if a in axes],
        *[part(F.col("day")).alias(a) for a, part in DATES.items() if a in axes],
        *[F.col(field).alias(a) for a, field in FIELDS.items() if a in axes],
        response_days("event_ts", parse_response_time("response_date")).alias("days"))
    placed = placed.withColumn(columns, F.coalesce(columns, F.lit("none")))
    cells = placed.groupBy(*axes).agg(F.count(F.lit(1)).alias("events"), F.count("days").alias("answered"), F.sum("days").alias("total"),
                                      F.min("days").alias("least"), F.max("days").alias("most"))
    found = [r[0] for r in cells.select(columns).distinct().limit(MOST_COLUMNS + 1).collect()]
    if len(found) > MOST_COLUMNS:
        raise ValueError(f"{columns} has more than {MOST_COLUMNS} values")
    order = MONTH_NAMES if columns == "month_name" else ()
    found.sort(key=lambda v: (order.index(v), v) if v in order else (len(order), v))
    value = {"count": F.sum("events"), "sum": F.sum("total"), "min": F.min("least"), "max": F.max("most"),
             "avg": F.sum("total") / F.sum("answered")}[agg]
    return cells.groupBy(*rows).pivot(columns, found).agg(value)


def feedback_trend(t: Tables, p: Params, months: int = 6, root: int | None = None) -> DataFrame:
    """Compliment and complaint events per month over the whole months before ``as_of``'s month.

    ``root`` counts only the events of that unit and the units below it.
    """
    end = first_of_month(p.as_of)
    first = add_months(end, -months)
    ev = _helpdesk(t, first, end, root=root).select("event_id", F.trunc("day", "month").alias("month"))
    kinds = []
    for kind in ("compliment", "complaint"):
        kinds.append(ev.join(_kind_events(t, kind), "event_id", "left_semi").select(F.lit(kind).alias("kind"), "month"))
    counts = kinds[0].unionByName(kinds[1]).groupBy("kind", "month").agg(F.count(F.lit(1)).alias("events"))
    grid = (t.spark.range(months).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))
            .select(F.explode(F.array(F.lit("compliment"), F.lit("complaint"))).alias("kind"), "month"))
    return grid.join(counts, ["kind", "month"], "left").select(
        "kind", "month", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def complaints_by_unit(t: Tables, p: Params, level: int = 2, months: int = 6, root: int | None = None) -> DataFrame:
    """Complaint events per month credited to each unit's ancestor at ``level``.

    ``root`` counts only the events of that unit and the units below it.
    """
    end = first_of_month(p.as_of)
    ev = _helpdesk(t, add_months(end, -months), end, root=root).join(_kind_events(t, "complaint"), "event_id", "left_semi")
    per_unit = ev.groupBy("org_unit_id", F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    anc = tree_of(t).filter(F.col("depth") >= level).select("org_unit_id", F.element_at("path", level).alias("anc"))
    names = t.org_units.select(F.col("org_unit_id").alias("anc"), F.col("name").alias("unit_name")).dropDuplicates(["anc"])
    return (per_unit.join(anc, "org_unit_id", "inner")
            .groupBy(F.col("anc"), "month").agg(F.sum("n").cast("bigint").alias("complaints"))
            .join(names, "anc", "left")
            .select(F.col("anc").alias("org_unit_id"), "unit_name", "month", "complaints"))


def event_ancestry(t: Tables) -> DataFrame:
    """Each helpdesk event with the names of its unit's ancestors, one column per depth."""
    ev = _helpdesk(t, None, None, require_time=False)
    return ev.join(level_names(t), "org_unit_id", "left").select(
        "event_id", F.col("day").alias("event_date"), "org_unit_id", *[f"level{i}_name" for i in range(1, 6)])


def event_counts_by_field(t: Tables, stage: str = C.HELPDESK, field: str = "helpdesk_category", root: int | None = None,
                          periods: list[str] | None = None, where: dict[str, str] | None = None,
                          by=("month", "org_unit_id", "value")) -> DataFrame:
    """Events of a stage by month, unit and value of one field (null for events without it).

    ``root`` keeps a subtree, ``periods`` (``yyyy`` or ``yyyyMM`` texts) some months or years, and
    ``where`` the events whose named fields equal the given texts in any case. ``by`` picks the axes; without
    ``value`` every event counts once.
    """
    ev = t.events([stage], require_time=True, cols=("event_id", "org_unit_id", "event_ts"))
    if root is not None:
        ev = ev.join(subtree(t, root), "org_unit_id", "left_semi")
    if periods is not None:
        ev = ev.filter(in_periods("event_ts", periods))
    for name, text in (where or {}).items():
        ev = ev.join(events_with_value_matching(t.event_values, name, F.lower("value") == text.lower()), "event_id", "left_semi")
    ev = ev.withColumn("month", F.trunc("day", "month"))
    if "value" not in by:
        return ev.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    vals = t.event_values.filter(F.col("field") == field).select("event_id", "value").distinct()
    return (ev.join(vals, "event_id", "left")
            .groupBy(*by)
            .agg(F.count(F.lit(1)).cast("bigint").alias("events")))


def _province_of(t: Tables) -> DataFrame:
    """Units at depth 2 or below with their depth-2 ancestor."""
    return tree_of(t).filter(F.col("depth") >= 2).select("org_unit_id", F.col("l2").alias("province"))


def stage_counts_by_province_month(t: Tables, first: dt.date = dt.date(2019, 1, 1), months: int = 12,
                                   stages=(C.REGISTRATION, C.CHW_IDENTIFICATION, C.PUBLIC_SUBSCRIPTION,
                                           C.OPT_OUT, C.HELPDESK)) -> DataFrame:
    """Events per province, stage and month, dense over every depth-2 unit, stage and month."""
    ev = t.events(stages, first, add_months(first, months),
                         cols=("event_id", "stage", "org_unit_id", "event_ts"))
    per_unit = ev.groupBy("org_unit_id", "stage", F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    counts = (per_unit.join(_province_of(t), "org_unit_id", "inner")
              .groupBy(F.col("province").alias("org_unit_id"), "stage", "month").agg(F.sum("n").alias("events")))
    month_list = F.array(*[F.lit(add_months(first, i)) for i in range(months)])
    grid = (tree_of(t).filter(F.col("depth") == 2).select("org_unit_id")
            .select("org_unit_id", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"))
            .select("org_unit_id", "stage", F.explode(month_list).alias("month")))
    return grid.join(counts, ["org_unit_id", "stage", "month"], "left").select(
        "org_unit_id", "stage", "month", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def _helpdesk_response(t: Tables) -> DataFrame:
    """Helpdesk events with a time, their province and response days (null when unanswered)."""
    ev = _helpdesk(t, None, None).join(_province_of(t), "org_unit_id", "inner")
    return (ev.join(_answered(t), "event_id", "left")
            .select("event_id", "province", "day", response_days("event_ts", "response_ts").alias("response_days")))


def response_time_by_province(t: Tables) -> DataFrame:
    """Per province and month: helpdesk events, answered events and mean response days."""
    rows = _helpdesk_response(t)
    return (rows.groupBy(F.col("province").alias("org_unit_id"), F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count("response_days").cast("bigint").alias("answered"),
                 F.avg("response_days").cast("double").alias("mean_days")))


def approx_response_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per province: answered helpdesk events and approximate median and 90th percentile of response days.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about ``1 / accuracy``).
    """
    rows = _helpdesk_response(t).filter(F.col("response_days").isNotNull())
    q = F.percentile_approx("response_days", [0.5, 0.9], accuracy)
    return (rows.groupBy(F.col("province").alias("org_unit_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"), q.alias("q"))
            .select("org_unit_id", "events", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_active_enrollments(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per province and month: approximate distinct enrollments with any event (HyperLogLog++)."""
    ev = t.program_events.filter(F.col("event_ts").isNotNull()).select(
        "org_unit_id", "enrollment_id", F.trunc(F.to_date("event_ts"), "month").alias("month"))
    placed = ev.join(_province_of(t), "org_unit_id", "inner")
    return (placed.groupBy(F.col("province").alias("org_unit_id"), "month")
            .agg(F.approx_count_distinct("enrollment_id", rsd).cast("bigint").alias("enrollments")))


def late_event_report(t: Tables, days: int = 30) -> DataFrame:
    """Per stage and month: events, events received more than ``days`` days late, and the largest delay."""
    ev = t.events(None, require_time=True,
                         cols=("event_id", "stage", "event_ts", "created_ts"))
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("created_ts"))
    whole_days = F.floor(delay / F.lit(86_400_000_000))
    return (ev.groupBy("stage", F.trunc("day", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count_if(delay > F.lit(days * 86_400_000_000)).cast("bigint").alias("late"),
                 F.greatest(F.coalesce(F.max(whole_days), F.lit(0)), F.lit(0)).cast("bigint").alias("max_delay_days")))


def helpdesk_operator_load(t: Tables) -> DataFrame:
    """Per helpdesk operator and month: events, answered events and mean response days.

    The operator is the event's single ``helpdesk_operator`` text (null when absent or given with
    differing values, a group of its own).
    """
    ev = _helpdesk(t, None, None)
    operator = single_values(t.event_values, ["helpdesk_operator"])
    rows = (ev.join(operator, "event_id", "left").join(_answered(t), "event_id", "left")
            .select(F.col("helpdesk_operator").alias("operator"), F.trunc("day", "month").alias("month"),
                    response_days("event_ts", "response_ts").alias("response_days")))
    return (rows.groupBy("operator", "month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
                 F.count("response_days").cast("bigint").alias("answered"),
                 F.avg("response_days").cast("double").alias("mean_days")))


OPT_OUT_LAG_BANDS = (("under_3", None), ("3_5", 3), ("6_8", 6), ("9_plus", 9))


def opt_out_lag_bands(t: Tables, p: Params) -> DataFrame:
    """Opt-outs per unit and month, banded by whole months since the enrollment's first registration.

    Opt-outs are those the opt-out series count (window, a single valid reason). The first
    registration is the earliest timed registration of the enrollment at any date; opt-outs
    without one fall in ``no_registration``. A registration after the opt-out gives a negative lag
    and the band ``under_3``. Each enrollment's first registration is one aggregated row before the
    join, so a heavy enrollment is not repeated.
    """
    outs = opt_outs_with_reason(t, p)
    first = (t.events([C.REGISTRATION], require_time=True, cols=("event_id", "enrollment_id", "event_ts"))
             .groupBy("enrollment_id").agg(F.min("event_ts").alias("first_registration")))
    lag = whole_months("first_registration", "event_ts")
    band = None
    for name, lower in reversed(OPT_OUT_LAG_BANDS):
        cond = F.lit(True) if lower is None else lag >= lower
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    rows = outs.join(first, "enrollment_id", "left").select(
        "org_unit_id", F.trunc("day", "month").alias("month"),
        F.when(F.col("first_registration").isNull(), F.lit("no_registration")).otherwise(band).alias("band"))
    return rows.groupBy("org_unit_id", "month", "band").agg(F.count(F.lit(1)).cast("bigint").alias("opt_outs"))


def rating_response_trend(t: Tables, p: Params) -> DataFrame:
    """National monthly answers and satisfied share per rating question, recounted from the events.

    Uses the answers the rating series count (window, a single valid answer per question); the
    daily per-unit counts are summed by month, so the month totals come from partial aggregates.
    """
    daily = service_ratings(t, p)
    satisfied = F.col("category").isin("satisfied", "very_satisfied")
    agg = daily.groupBy(F.col("metric").alias("question"), F.trunc("period_start", "month").alias("month")).agg(
        F.sum("value").alias("answers"), F.sum(F.when(satisfied, F.col("value")).otherwise(0)).alias("satisfied"))
    return agg.select("question", "month", F.col("answers").cast("bigint"), F.col("satisfied").cast("bigint"),
                      percent(F.col("satisfied"), F.col("answers"), 1, zero_as=0).alias("share"))


def registration_languages(t: Tables, p: Params) -> DataFrame:
    """Window registrations per province and preferred message language, with consent and shares.

    Every distinct registration with ``as_of - days <= event_ts < as_of`` on a unit at depth 2 or
    below counts once, under the language of its enrollment's person: the ``language`` attribute
    trimmed and lower-cased, a full language name replaced by its code, and ``unknown`` when the
    person, the attribute or its text is missing. ``consented`` counts the registrations whose
    person's ``consent`` attribute reads ``true`` (any case). ``share`` is the language's percent
    of the province's registrations (one decimal, half up).

    Registrations are counted per enrollment and unit first, so the person lookups join
    aggregated rows, and the tree is joined to per-unit sums only.
    """
    ev = t.events([C.REGISTRATION], p.window_start, p.as_of, cols=("event_id", "enrollment_id", "org_unit_id", "event_ts"))
    per_enrollment = ev.groupBy("enrollment_id", "org_unit_id").agg(F.count(F.lit(1)).alias("n"))
    owners = t.enrollments.select("enrollment_id", "entity_id").dropDuplicates(["enrollment_id"])
    attrs = (t.person_attributes.filter(F.col("attribute").isin("language", "consent"))
             .groupBy("entity_id")
             .agg(F.max(F.when(F.col("attribute") == "language", F.col("value"))).alias("language_text"),
                  F.max(F.when(F.col("attribute") == "consent", F.col("value"))).alias("consent_text")))
    text = F.lower(F.trim(F.col("language_text")))
    text = F.when(text != "", text)
    language = F.coalesce(decode(text, C.LANGUAGE_NAMES), text, F.lit("unknown"))
    consented = F.coalesce(F.lower(F.trim(F.col("consent_text"))) == "true", F.lit(False))
    rows = (per_enrollment.join(owners, "enrollment_id", "left").join(attrs, "entity_id", "left")
            .select("org_unit_id", language.alias("language"), consented.alias("consented"), "n"))
    per_unit = rows.groupBy("org_unit_id", "language").agg(
        F.sum("n").alias("registrations"), F.sum(F.when(F.col("consented"), F.col("n")).otherwise(0)).alias("consented"))
    by_province = (per_unit.join(_province_of(t), "org_unit_id", "inner")
                   .groupBy(F.col("province").alias("org_unit_id"), "language")
                   .agg(F.sum("registrations").alias("registrations"), F.sum("consented").alias("consented")))
    province = Window.partitionBy("org_unit_id")
    return by_province.select(
        "org_unit_id", "language", F.col("registrations").cast("bigint"), F.col("consented").cast("bigint"),
        percent(F.col("registrations"), F.sum("registrations").over(province), 1).alias("share"))
