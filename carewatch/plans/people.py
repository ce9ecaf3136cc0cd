"""Jobs that follow people and their enrollments through the programme."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import add_months, first_of_month, in_window, parse_iso_date
from carewatch.operators.components import connected_components, links_by_key
from carewatch.operators.events import single_values, with_enrollment
from carewatch.plans.tree import tree_of, unit_paths
from carewatch.sources.tables import Tables

PERSON_KEYS = ("phone", "nurse_key")


def link_duplicate_persons(t: Tables, attributes=PERSON_KEYS) -> DataFrame:
    """Person records that belong to one human, because they share a phone or nurse key.

    Keys are compared without white space at either end; null and empty ones link nobody, and a phone
    never matches a nurse key. Links chain. Per person: ``person_id`` (the lowest entity_id of the
    group), ``members`` of the group and the ``enrollments`` they hold together.
    """
    key = F.btrim(F.col("value"), F.lit(" \t\r\n"))
    holders = (t.person_attributes.where(F.col("attribute").isin(list(attributes)) & (key != ""))
               .select("attribute", key.alias("key"), "entity_id")
               .join(t.persons.select("entity_id"), "entity_id", "left_semi"))
    groups = connected_components(links_by_key(holders, ["attribute", "key"], "entity_id"))
    held = (t.enrollments.where("entity_id is not null").groupBy("entity_id").agg(F.count(F.lit(1)).alias("held")))
    people = (t.persons.select("entity_id").join(groups.withColumnRenamed("node", "entity_id"), "entity_id", "left")
              .join(held, "entity_id", "left")
              .select("entity_id", F.coalesce("component", "entity_id").alias("person_id"), F.coalesce("held", F.lit(0)).alias("held")))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("members"), F.sum("held").alias("enrollments"))
    return people.join(sizes, "person_id").select("entity_id", "person_id", "members", "enrollments")


def _month_range(first: dt.date, last: dt.date) -> Column:
    """Array of the first days of the months from ``first`` to ``last``."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))


def active_subscribers(t: Tables, p: Params) -> DataFrame:
    """Enrollments that get messages per province and month: opening, joined, departed and closing.

    An enrollment is active from a signup to the next opt-out, in the province of its latest signup.
    Its state only matters at the midnights between months, so each enrollment is reduced to the last
    signup or opt-out of every month (an opt-out wins at the same time). Where that state differs
    from the month before, it leaves one province and joins another; the numbers at the end of a
    month are the running sum of these moves. Provinces and months without any have rows of zeros;
    the row without a unit holds signups outside all provinces.
    """
    end = first_of_month(p.as_of)
    stages = [*C.SIGNUP_METRICS, C.OPT_OUT]
    events = with_enrollment(t.program_events.where(F.col("stage").isin(stages) & in_window("event_ts", C.MOTHER_START, end)),
                             t.enrollments)
    stopped = F.col("stage") == C.OPT_OUT
    state = (events.groupBy("enrollment_id", F.trunc(F.to_date("event_ts"), "month").alias("month"))
             .agg(F.max_by(F.struct((~stopped).alias("active"), "org_unit_id"), F.struct("event_ts", stopped, "event_id")).alias("s"))
             .select("enrollment_id", "month", F.col("s.active").alias("active"), F.col("s.org_unit_id").alias("org_unit_id"))
             .join(unit_paths(t).select("org_unit_id", F.col("l2").alias("province")), "org_unit_id", "left"))
    place = F.when(F.col("active"), F.struct("province"))  # null: not subscribed
    by_month = Window.partitionBy("enrollment_id").orderBy("month")
    moves = (state.select("month", place.alias("now"), F.lag(place).over(by_month).alias("was"))
             .where(~F.col("now").eqNullSafe(F.col("was"))))
    sides = F.array(F.when(F.col("now").isNotNull(), F.struct(F.col("now.province"), F.lit(1).alias("joined"), F.lit(0).alias("departed"))),
                    F.when(F.col("was").isNotNull(), F.struct(F.col("was.province"), F.lit(0).alias("joined"), F.lit(1).alias("departed"))))
    changes = (moves.select("month", F.explode(F.filter(sides, lambda s: s.isNotNull())).alias("s"))
               .groupBy("month", F.col("s.province").alias("province"))
               .agg(F.sum("s.joined").alias("joined"), F.sum("s.departed").alias("departed")))
    provinces = tree_of(t).where("depth = 2").select("org_unit_id").unionByName(t.spark.createDataFrame([(None,)], "org_unit_id long"))
    grid = provinces.select("org_unit_id", F.explode(_month_range(C.MOTHER_START, add_months(end, -1))).alias("at"))
    rows = (grid.join(changes, (F.col("at") == F.col("month")) & F.col("org_unit_id").eqNullSafe(F.col("province")), "left")
            .select("org_unit_id", F.col("at").alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "departed")]))
    so_far = Window.partitionBy("org_unit_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("joined") - F.col("departed")).over(so_far)
    return rows.select("org_unit_id", "month", (closing - F.col("joined") + F.col("departed")).alias("opening"),
                       "joined", "departed", closing.alias("closing"))


def overdue_baby_switches(t: Tables, p: Params) -> DataFrame:
    """Mothers past their due date who neither switched to baby messages nor opted out since registering.

    Each enrollment counts by its latest registration with a usable due date. One aggregate per
    enrollment finds that registration and the latest switch or opt-out, so nothing is joined back:
    the enrollment is listed if that latest stop lies before the registration or is missing.
    """
    before = in_window("event_ts", None, p.as_of)
    stops = [C.BABY_SWITCH, C.OPT_OUT]
    events = t.program_events.where(before & F.col("stage").isin([C.REGISTRATION, *stops]))
    due = (single_values(t.event_values, ["due_date"]).select("event_id", parse_iso_date("due_date").alias("due_date"))
           .where("due_date is not null"))
    registered = (events.where(F.col("stage") == C.REGISTRATION).join(due, "event_id")
                  .select("enrollment_id", "event_ts", "event_id", "org_unit_id", "due_date"))
    stopped = events.where(F.col("stage").isin(stops)).select("enrollment_id", F.col("event_ts").alias("stop_ts"))
    latest = (registered.unionByName(stopped, allowMissingColumns=True).groupBy("enrollment_id")
              .agg(F.max(F.when(F.col("event_id").isNotNull(), F.struct("event_ts", "event_id", "org_unit_id", "due_date"))).alias("r"),
                   F.max("stop_ts").alias("stop_ts"))
              .where(F.col("r.due_date") < F.lit(p.as_of)).where("stop_ts is null or stop_ts < r.event_ts"))
    return (latest.join(t.enrollments.select("enrollment_id", "entity_id"), "enrollment_id")
            .select("enrollment_id", "entity_id", "r.org_unit_id", "r.due_date",
                    F.datediff(F.lit(p.as_of), "r.due_date").alias("days_overdue")))


def place_unallocated_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Unplaced events with the facility their enrollment points to, and the event table corrected by it.

    An enrollment's facilities are reduced to the lowest and highest one: if they are equal, there is
    exactly one and its unplaced events go there (``placed``). Otherwise they stay (``several`` or
    ``none``). The corrected table holds every event once.
    """
    units = tree_of(t).select("org_unit_id", "is_unallocated", ((F.col("depth") == 5) & ~F.col("is_unallocated")).alias("facility"))
    events = t.program_events
    known = (events.select("enrollment_id", "org_unit_id").join(units.where("facility"), "org_unit_id")
             .groupBy("enrollment_id").agg(F.min("org_unit_id").alias("lo"), F.max("org_unit_id").alias("hi")))
    nowhere = t.org_units.where("is_unallocated").select("org_unit_id")
    unplaced = events.join(nowhere, "org_unit_id", "left_semi").dropDuplicates(["event_id"])
    outcome = F.when(F.col("lo").isNull(), "none").when(F.col("lo") == F.col("hi"), "placed").otherwise("several")
    judged = (unplaced.join(known, "enrollment_id", "left")
              .select(*events.columns, outcome.alias("outcome"), F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("facility")))
    others = events.join(nowhere, "org_unit_id", "left_anti").select(*events.columns).dropDuplicates(["event_id"])
    moved = judged.withColumn("org_unit_id", F.coalesce("facility", "org_unit_id")).select(*events.columns)
    return judged.select("event_id", "enrollment_id", "outcome", F.col("facility").alias("org_unit_id")), others.unionByName(moved)
