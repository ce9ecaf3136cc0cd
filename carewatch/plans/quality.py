"""Data-quality jobs: what the metric jobs would drop, reject or count twice, made visible.

Each check is one or two aggregations keyed by the event (or event and field), so a hot key is
reduced by partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.functions.dates import ISO_DATE
from carewatch.functions.values import stored_number
from carewatch.sources.tables import SCHEMAS, Tables

SENTINEL_DATE = "0000-00-00"
VISITS = ("first_visits", "visits_before_20w", "visits_from_20w")  # the first is the sum of the others


def field_completeness(t: Tables) -> DataFrame:
    """Per stage and field it carries: events, with a value, blank only, missing, and held in several rows."""
    ev = t.events(cols=("event_id", "stage"))
    per_stage = ev.groupBy("stage").agg(F.count(F.lit(1)).alias("events"))
    filled = F.trim(F.col("value")) != ""
    per_event = (t.event_values.groupBy("event_id", "field")
                 .agg(F.count(F.lit(1)).alias("n"), F.max(F.when(filled, 1).otherwise(0)).alias("has_value")))
    held = (per_event.join(ev, "event_id", "inner")
            .groupBy("stage", "field")
            .agg(F.count_if(F.col("has_value") == 1).alias("with_value"),
                 F.count_if(F.col("has_value") == 0).alias("blank"),
                 F.count_if(F.col("n") > 1).alias("repeated")))
    return held.join(per_stage, "stage", "inner").select(
        "stage", "field", F.col("events").cast("bigint"), F.col("with_value").cast("bigint"),
        F.col("blank").cast("bigint"),
        (F.col("events") - F.col("with_value") - F.col("blank")).cast("bigint").alias("missing"),
        F.col("repeated").cast("bigint"))


def never_registered_enrollments(t: Tables) -> DataFrame:
    """Enrollments with CHW or public events and no registration at any time."""
    ev = t.events([C.REGISTRATION, *C.CHANNELS],
                         cols=("event_id", "enrollment_id", "stage", "event_ts"))
    sub = F.col("stage") != C.REGISTRATION
    agg = ev.groupBy("enrollment_id").agg(
        F.count_if(F.col("stage") == C.REGISTRATION).alias("registrations"),
        F.count_if(F.col("stage") == C.CHW_IDENTIFICATION).cast("bigint").alias("chw_events"),
        F.count_if(F.col("stage") == C.PUBLIC_SUBSCRIPTION).cast("bigint").alias("public_events"),
        F.min(F.when(sub, F.col("event_ts"))).alias("first_ts"))
    return (agg.filter((F.col("registrations") == 0))
            .select("enrollment_id", "chw_events", "public_events", "first_ts"))


def _valid_value(field: str):
    """Condition for a usable value of ``field``, or None when the field is not checked."""
    v = F.col("value")
    if field in ("due_date", "birth_date"):
        return v.rlike(ISO_DATE) & v.try_cast("date").isNotNull()
    if field == "opt_out_reason":
        return v.isin(list(C.OPT_OUT_REASONS))
    if field == "nurse_opt_out_reason":
        return v.isin(list(C.NURSE_OPT_OUT_REASONS) + list(C.NURSE_OPT_OUT_REASONS.values()))
    if field in C.RATING_FIELDS:
        return v.isin(list(C.RATING_LEVELS))
    return None


CHECKED_FIELDS = ("due_date", "birth_date", "opt_out_reason", "nurse_opt_out_reason") + C.RATING_FIELDS


def invalid_field_values(t: Tables) -> DataFrame:
    """Unusable field values by field and reason (null, sentinel, empty, invalid), with an example."""
    vals = t.event_values.filter(F.col("field").isin(list(CHECKED_FIELDS)))
    valid = None
    for f in CHECKED_FIELDS:
        cond = (F.col("field") == f) & _valid_value(f)
        valid = cond if valid is None else valid | cond
    v = F.col("value")
    reason = (F.when(v.isNull(), F.lit("null")).when(v == SENTINEL_DATE, F.lit("sentinel"))
              .when(F.trim(v) == "", F.lit("empty")).when(~valid, F.lit("invalid")))
    bad = vals.select("event_id", "field", "value", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return (bad.groupBy("field", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_distinct("event_id").cast("bigint").alias("events"),
                 F.min("value").alias("example")))


def conflicting_event_fields(t: Tables) -> DataFrame:
    """Events holding one field in several rows: row count, distinct values and whether they differ."""
    agg = t.event_values.groupBy("event_id", "field").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("distinct_values"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null"))
    return agg.filter(F.col("rows") > 1).select(
        "event_id", "field", F.col("rows").cast("bigint"), F.col("distinct_values").cast("bigint"),
        ((F.col("distinct_values") + F.col("has_null")) > 1).alias("conflict"))


def orphan_events(t: Tables) -> DataFrame:
    """Per stage: events without an enrollment, a person, a known unit or a time."""
    ev = t.events(cols=("event_id", "enrollment_id", "stage", "org_unit_id", "event_ts"))
    enr = t.enrollments.select("enrollment_id", "entity_id", F.lit(True).alias("has_enrollment")).dropDuplicates(["enrollment_id"])
    people = t.persons.select("entity_id", F.lit(True).alias("has_person")).dropDuplicates(["entity_id"])
    units = t.org_units.select("org_unit_id", F.lit(True).alias("has_unit")).dropDuplicates(["org_unit_id"])
    joined = (ev.join(enr, "enrollment_id", "left").join(people, "entity_id", "left")
              .join(units, "org_unit_id", "left"))
    return joined.groupBy("stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("has_enrollment").isNull()).cast("bigint").alias("no_enrollment"),
        F.count_if(F.col("has_enrollment").isNotNull() & F.col("has_person").isNull()).cast("bigint").alias("no_person"),
        F.count_if(F.col("has_unit").isNull()).cast("bigint").alias("no_unit"),
        F.count_if(F.col("event_ts").isNull()).cast("bigint").alias("no_time"))


EVENT_COLUMNS = [f.name for f in SCHEMAS["program_events"].fields]


def event_variants(events: DataFrame) -> DataFrame:
    """Distinct versions of each event with their copy counts: (all event columns, copies)."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_program_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per event with its copy count, and the rows of events whose copies disagree.

    A disagreeing event keeps the version with the latest ``created_ts``, ties broken by the lowest
    ``org_unit_id``. Versions are grouped first, so a heavily repeated event is one row per version
    before the per-event shuffle.
    """
    variants = event_variants(events)
    rank = F.struct(F.col("created_ts"), -F.col("org_unit_id"))
    keep = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c != "event_id"])
    per_event = variants.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("bigint").alias("copies"),
        F.max_by(keep, rank).alias("kept"))
    deduped = per_event.select("event_id", *[F.col(f"kept.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"],
                               "copies")
    conflicting = per_event.filter(F.col("versions") > 1).select("event_id")
    conflicts = events.join(conflicting, "event_id", "left_semi")
    return deduped, conflicts


def shared_person_keys(t: Tables, attributes=("phone", "nurse_key")) -> DataFrame:
    """Phone numbers and nurse keys held by more than one person.

    A key is the attribute's text with surrounding spaces removed (empty text and nulls are not
    keys). Per shared key: ``people`` holding it, ``forms`` (distinct stored texts behind it),
    and how many of those people have a mother or a nurse enrollment. Shared nurse keys matter
    because nurse registrations are counted once per key; shared phones merge people in the
    phone counts.

    Holders are first reduced to one row per key and person with the person's programme flags,
    then counted per key with map-side partial aggregation, so a key held by very many people is
    folded before its shuffle; pairs of holders are never listed.
    """
    key = F.trim(F.col("value"))
    holders = (t.person_attributes.filter(F.col("attribute").isin(list(attributes)) & (key != ""))
               .select("attribute", key.alias("value"), F.col("value").alias("form"), "entity_id"))
    programmes = (t.enrollments.filter(F.col("entity_id").isNotNull())
                  .groupBy("entity_id")
                  .agg(F.max(F.col("program") == "mother").alias("mother"),
                       F.max(F.col("program") == "nurse").alias("nurse")))
    people = (holders.select("attribute", "value", "entity_id").distinct()
              .join(programmes, "entity_id", "left")
              .groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("people"),
                   F.count_if(F.coalesce(F.col("mother"), F.lit(False))).alias("mothers"),
                   F.count_if(F.coalesce(F.col("nurse"), F.lit(False))).alias("nurses"))
              .filter(F.col("people") > 1))
    forms = (holders.select("attribute", "value", "form").distinct()
             .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("forms")))
    return people.join(forms, ["attribute", "value"], "inner").select(
        "attribute", "value", *[F.col(c).cast("bigint") for c in ("people", "forms", "mothers", "nurses")])


def suspect_antenatal_inputs(t: Tables) -> DataFrame:
    """Stored antenatal inputs that are probably entry errors, since targets are computed from them.

    ``outlier``: further from the unit's median (``usual``) than five times the median distance from it,
    and than 5. ``mismatch``: first visits differ from the sum of those before and from 20 weeks.
    Values that are no plain decimal number are ignored. A group holds one unit's inputs, so it is as
    long as the calendar.
    """
    inputs = t.metric_catalog.where(F.col("family") == "antenatal_inputs").select("metric").distinct()
    exact = F.when(F.trim("value").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), stored_number("value"))
    key = ["metric", "category", "period_type", "period_start", "org_unit_id"]
    stored = t.metric_values.join(F.broadcast(inputs), "metric", "left_semi").select(*key, exact.alias("exact")).where("exact is not null")
    series = Window.partitionBy("metric", "category", "period_type", "org_unit_id")
    value = F.col("exact").cast("double")
    rated = (stored.withColumn("value", value).withColumn("usual", F.median("value").over(series))
             .withColumn("distance", F.abs(F.col("value") - F.col("usual"))).withColumn("spread", F.median("distance").over(series)))
    period = Window.partitionBy("category", "period_type", "period_start", "org_unit_id")
    first, early, late = (F.max(F.when(F.col("metric") == name, F.col("exact"))).over(period) for name in VISITS)
    outlier = F.col("distance") > F.when(F.col("spread") < 1, 5.0).otherwise(5 * F.col("spread"))
    mismatch = F.col("metric").isin(list(VISITS)) & F.coalesce(first != early + late, F.lit(False))
    return (rated.select(*key, "value", "usual", outlier.alias("outlier"), mismatch.alias("mismatch"))
            .where("outlier or mismatch"))
