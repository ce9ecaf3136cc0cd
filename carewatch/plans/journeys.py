"""Jobs that read each enrollment's or person's events in order: transitions, survival, pregnancies.

One enrollment may hold a large share of all events. Every job first reduces events to one row per hour
or day, with partial aggregation, so what meets in one task is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import MICROS_PER_DAY, day_of, in_window, midnight, parse_iso_date
from carewatch.operators.events import distinct_events, single_values, with_enrollment, with_person
from carewatch.operators.medians import exact_median
from carewatch.plans.tree import unit_paths
from carewatch.session import checkpoint_dir
from carewatch.sources.tables import Tables

HOUR, SECOND = 3_600_000_000, 1_000_000  # in microseconds
PREGNANCY_DAYS = 280


def stage_transitions(t: Tables) -> DataFrame:
    """Which stage follows which within enrollments: how often, in how many, and after how many days.

    Events are ordered by time, then id; those without a time are left out. An enrollment's first event
    follows null and its last is followed by null. Within an hour events are ordered by a window; the
    last event of an hour then meets the first of the enrollment's next one.
    """
    events = (distinct_events(t.program_events, cols=("event_id", "enrollment_id", "stage", "event_ts"), require_time=True)
              .select("enrollment_id", F.date_trunc("hour", F.col("event_ts").cast("timestamp_ntz")).alias("hour"),
                      F.struct("event_ts", "event_id", "stage").alias("e")))
    before = F.lag("e").over(Window.partitionBy("enrollment_id", "hour").orderBy("e"))
    within = events.select("enrollment_id", before.alias("a"), F.col("e").alias("b")).where("a is not null")
    hours = events.groupBy("enrollment_id", "hour").agg(F.min("e").alias("first"), F.max("e").alias("last"))
    by_hour = Window.partitionBy("enrollment_id").orderBy("hour")
    nothing = F.lit(None).cast(events.schema["e"].dataType)
    linked = hours.select("enrollment_id", "first", "last", F.lag("last").over(by_hour).alias("earlier"), F.lead("first").over(by_hour).alias("later"))
    ends = F.array(F.struct(F.col("earlier").alias("a"), F.col("first").alias("b")),
                   F.when(F.col("later").isNull(), F.struct(F.col("last").alias("a"), nothing.alias("b"))))
    across = linked.select("enrollment_id", F.explode(ends).alias("s")).where("s is not null").select("enrollment_id", "s.a", "s.b")
    checkpoint_dir(t.spark)  # the steps are counted twice and the times read once per pass of the median
    steps = within.unionByName(across).select(
        "enrollment_id", F.col("a.stage").alias("from_stage"), F.col("b.stage").alias("to_stage"),
        F.timestamp_diff("MICROSECOND", F.col("a.event_ts"), F.col("b.event_ts")).alias("micros")).checkpoint()
    pair = ["from_stage", "to_stage"]
    counted = (steps.groupBy(*pair, "enrollment_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("enrollments")))
    times = steps.where("from_stage is not null and to_stage is not null").groupBy(*pair, "micros").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    medians = exact_median(times, pair, "micros", (HOUR, SECOND, 1))
    return (counted.join(medians, pair, "left")
            .select(*pair, "transitions", "enrollments", (F.col("median") / MICROS_PER_DAY).alias("median_days")))


def subscription_survival(t: Tables, p: Params) -> DataFrame:
    """Share of each province's subscribers who still subscribe after each whole week (Kaplan-Meier).

    An enrollment starts with its first signup and ends with its first opt-out from then on. Those still
    subscribed at the report day count as at risk up to their length so far, so recent ones do not
    lower the share. Weeks without an end are listed too; the rows without a unit are signups outside all
    provinces.
    """
    signup = F.col("stage").isin(list(C.SIGNUP_METRICS))
    events = t.program_events.where(F.col("stage").isin([*C.SIGNUP_METRICS, C.OPT_OUT]) & in_window("event_ts", C.MOTHER_START, p.as_of))
    left_ts = F.when(~signup, F.col("event_ts"))
    days = (events.groupBy("enrollment_id", day_of("event_ts").alias("day"))
            .agg(F.min(F.when(signup, F.struct("event_ts", "event_id", "org_unit_id"))).alias("joined"),
                 F.min(left_ts).alias("first_out"), F.max(left_ts).alias("last_out")))
    start = F.min("joined").over(Window.partitionBy("enrollment_id"))
    same_day = F.col("day") == day_of("start.event_ts")
    # On the first day only an opt-out after the signup counts; its length is zero weeks whatever its hour.
    out = (F.when(same_day & (F.col("last_out") >= F.col("start.event_ts")), F.col("start.event_ts"))
           .when(F.col("day") > day_of("start.event_ts"), F.col("first_out")))
    lives = (days.withColumn("start", start).where("start is not null")
             .groupBy("enrollment_id", "start").agg(F.min(out).alias("end")))
    micros = F.timestamp_diff("MICROSECOND", F.col("start.event_ts"), F.coalesce("end", midnight(p.as_of)))
    lengths = (with_enrollment(lives, t.enrollments)
               .groupBy(F.col("start.org_unit_id").alias("unit"), F.floor(micros / (7 * MICROS_PER_DAY)).cast("int").alias("week"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("end").alias("ended")))
    provinces = unit_paths(t).select(F.col("org_unit_id").alias("unit"), F.col("l2").alias("org_unit_id"))
    per_week = (lengths.join(provinces, "unit", "left").groupBy("org_unit_id", "week")
                .agg(F.sum("n").alias("n"), F.sum("ended").alias("ended")))
    # Each week also fills the weeks since the last one that some enrollment reached.
    by_week = Window.partitionBy("org_unit_id").orderBy("week")
    since = F.coalesce(F.lag("week").over(by_week) + 1, F.lit(0))
    filled = (per_week.withColumn("at", F.sequence(since, F.col("week"))).select("org_unit_id", "n", "ended", F.col("week").alias("own"), F.explode("at").alias("week"))
              .select("org_unit_id", "week", *[F.when(F.col("week") == F.col("own"), F.col(c)).otherwise(0).alias(c) for c in ("n", "ended")]))
    at_risk = F.sum("n").over(by_week.rowsBetween(0, Window.unboundedFollowing))
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    return (filled.withColumn("at_risk", at_risk)
            .select("org_unit_id", "week", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("remaining")))


def registered_pregnancies(t: Tables) -> DataFrame:
    """Pregnancies per person: repeated registrations until the due date belong to the first one.

    A pregnancy ends on the due date of the registration that opened it, at the latest after 280 days
    or if that date is missing or unusable. It lasts at least to the end of its first day, so only the first
    registration of a day can open one, and a person's days are folded in order. The ``registrations``
    of all pregnancies add up to those with a time and a known person.
    """
    events = with_person(distinct_events(t.program_events, [C.REGISTRATION], require_time=True), t.enrollments).where("entity_id is not null")
    due = single_values(t.event_values, ["due_date"]).select("event_id", parse_iso_date("due_date").alias("due_date"))
    days = (events.join(due, "event_id", "left")
            .withColumn("due_date", F.when(F.col("due_date") >= F.col("day"), F.col("due_date")))
            .groupBy("entity_id", F.col("day").alias("registered"))
            .agg(F.min(F.struct("event_ts", "event_id", "org_unit_id", "due_date")).alias("e"), F.count(F.lit(1)).alias("registrations")))
    latest = F.date_add("registered", PREGNANCY_DAYS)
    opened = days.select("entity_id", F.struct("registered", "e.event_id", "e.org_unit_id", "e.due_date", "registrations",
                                               F.least(F.col("e.due_date"), latest).alias("ends")).alias("d"))
    people = opened.groupBy("entity_id").agg(F.array_sort(F.collect_list("d")).alias("days"))

    def fold(found, day):
        last = F.try_element_at(found, F.lit(-1))
        grown = last.withField("registrations", last["registrations"] + day["registrations"])
        return (F.when(last.isNull() | (day["registered"] > last["ends"]), F.concat(found, F.array(day)))
                .otherwise(F.concat(F.slice(found, 1, F.size(found) - 1), F.array(grown))))

    none = F.slice("days", 1, 0)
    return (people.select("entity_id", F.posexplode(F.aggregate("days", none, fold)).alias("at", "d"))
            .select("entity_id", (F.col("at") + 1).alias("pregnancy_no"), "d.event_id", "d.org_unit_id", "d.registered", "d.due_date",
                    "d.registrations"))
