"""Refresh of the stored facts: recount series, merge them into the store, audit the change.

``refresh`` recounts every series family over the lookback window, stacks the tallies into one and
merges it into the store once, so the store is read and rewritten once per run whatever the number
of series. The audit compares the tally with the store before anything is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.values import stored_number
from carewatch.operators.events import EVENT_COLS
from carewatch.operators.tally import stack
from carewatch.plans import metrics as M
from carewatch.plans.tree import unit_paths
from carewatch.session import checkpoint_dir, remove_scratch, scratch_path
from carewatch.sources import store as S
from carewatch.sources.tables import STORE_KEY, Tables

SIGNUP_FAMILY = "signups"
OPT_OUT_FAMILIES = ("opt_outs", "attributed_opt_outs")
TIER_FAMILIES = ("nurse_registrations_by_tier", "nurse_registrations_provincial")
FIRST_NURSE_FAMILIES = ("nurse_registrations", *TIER_FAMILIES)


def catalog_series(t: Tables, families) -> DataFrame:
    """(metric, category) of the catalog rows of some families."""
    return (t.metric_catalog.filter(F.col("family").isin(list(families)))
            .select("metric", "category").distinct())


def with_staged_events(t: Tables, path: str) -> Tables:
    """The tables with the distinct events written once to ``path``, as Parquet by stage.

    Families read events in different windows and stages. Staging replaces one de-duplication
    shuffle per family by a single one, and every family still reads only its own stages, columns
    and, through pushed filters, days. A lost executor re-reads the files.
    """
    events = t.program_events.select(*EVENT_COLS)
    events.dropDuplicates(["event_id"]).write.partitionBy("stage").parquet(path)
    return t.copy().with_unique_events(t.spark.read.schema(events.schema).parquet(path))


def family_tallies(t: Tables, p: Params, families=None) -> DataFrame:
    """All tallies of the chosen families (default: every refreshed family), stacked."""
    names = list(M.FAMILIES) if families is None else list(families)
    shared = {name: {} for name in names}
    if any(name in TIER_FAMILIES for name in names):
        paths = unit_paths(t)
        for name in set(names) & set(TIER_FAMILIES):
            shared[name]["paths"] = paths
    if sum(name in FIRST_NURSE_FAMILIES for name in names) > 1:
        checkpoint_dir(t.spark)
        first = M.first_nurse_registrations(t, p).checkpoint()
        for name in set(names) & set(FIRST_NURSE_FAMILIES):
            shared[name]["first"] = first
    parts = [M.FAMILIES[name](t, p, **shared[name]) for name in names]
    cols = ["metric", "category", "period_type", "period_start", "org_unit_id"]
    return stack(*[df.select(*cols, F.col("value").cast("double").alias("value")) for df in parts])


def refresh(t: Tables, p: Params, store_path: str, run_ts: dt.datetime, families=None) -> DataFrame:
    """Recount the families over the window, merge into the store and return the audit log."""
    names = list(M.FAMILIES) if families is None else list(families)
    staging = None
    if len(names) > 1 and not t.unique_events:
        staging = scratch_path(t.spark, "distinct-events")
        t = with_staged_events(t, staging)
    tally = family_tallies(t, p, names)
    log = S.merge(t.spark, store_path, tally, catalog_series(t, names), run_ts, p.stored_by)
    if staging:
        remove_scratch(t.spark, staging)  # the merge has stored its tally and log
    return log.orderBy("metric", "category")


def restate_signups(t: Tables, p: Params, store_path: str, run_ts: dt.datetime) -> DataFrame:
    """Recount the window's daily signups, merge them into the store and return their audit rows."""
    return refresh(t, p, store_path, run_ts, families=[SIGNUP_FAMILY])


def purge(t: Tables, store: DataFrame, target_path: str, families=OPT_OUT_FAMILIES) -> DataFrame:
    """Write the store without every series of the families to ``target_path``; return it."""
    S.write_store(S.remove_series(store, catalog_series(t, families)), target_path)
    return S.read_store(t.spark, target_path)


def full_signups(t: Tables, p: Params) -> DataFrame:
    """Daily signups over the whole history before ``as_of``."""
    return M.signups(t, p, full_history=True)


def backfill_signups(t: Tables, p: Params, store: DataFrame, target_path: str, run_ts: dt.datetime) -> DataFrame:
    """Recount signups over the full history and write the store with those series replaced.

    Returns the recount. The new store version is written to ``target_path``.
    """
    checkpoint_dir(t.spark)
    tally = full_signups(t, p).checkpoint(eager=True)
    metrics = list(C.SIGNUP_METRICS.values())
    S.write_store(S.replace_series(store, tally, metrics, run_ts, p.stored_by), target_path)
    return tally


def stale_signup_facts(t: Tables, p: Params) -> DataFrame:
    """Stored daily signup counts that a full recount contradicts, and counts the store lacks."""
    counted = full_signups(t, p).select("metric", "period_start", "org_unit_id", F.col("value").alias("counted"))
    stored = (t.metric_values
              .filter(F.col("metric").isin(list(C.SIGNUP_METRICS.values())) & (F.col("period_type") == C.DAY)
                      & (F.col("period_start") < F.lit(p.as_of)))
              .dropDuplicates(list(STORE_KEY))
              .select("metric", "period_start", "org_unit_id", stored_number("value").alias("stored"),
                      F.lit(True).alias("__stored")))
    j = stored.join(counted, ["metric", "period_start", "org_unit_id"], "full_outer")
    count0 = F.coalesce(F.col("counted"), F.lit(0))
    differs = F.col("stored").isNull() | (F.col("stored") != count0)
    kind = (F.when(F.col("__stored").isNull(), F.lit("missing"))
            .when(F.col("counted").isNull(), F.lit("stale")).otherwise(F.lit("wrong")))
    return j.filter(differs).select("metric", "period_start", "org_unit_id", F.col("stored").cast("double"),
                                    count0.cast("bigint").alias("counted"), kind.alias("kind"))


def resolve_fact_keys(t: Tables) -> DataFrame:
    """Stored facts with catalog metric ids and calendar period ids, and whether both resolved."""
    catalog = t.metric_catalog.groupBy("metric", "category").agg(F.min("metric_id").alias("metric_id"))
    periods = t.periods.groupBy("period_type", "period_start").agg(F.min("period_id").alias("period_id"))
    facts = t.metric_values.select(*STORE_KEY)  # the store holds each key once
    return (facts.join(F.broadcast(catalog), ["metric", "category"], "left")
            .join(F.broadcast(periods), ["period_type", "period_start"], "left")
            .select(*STORE_KEY, F.col("metric_id").cast("bigint"), F.col("period_id").cast("bigint"),
                    (F.col("metric_id").isNotNull() & F.col("period_id").isNotNull()).alias("resolved")))


def store_series_coverage(t: Tables) -> DataFrame:
    """Per series of the catalog or the store: rows, units, date span, deleted and unusable rows."""
    facts = t.metric_values.groupBy("metric", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("org_unit_id").alias("units"),
        F.min("period_start").alias("first"), F.max("period_start").alias("last"),
        F.count_if(F.col("deleted")).alias("deleted"),
        F.count_if(stored_number("value").isNull()).alias("unusable"))
    catalog = t.metric_catalog.select("metric", "category", F.lit(True).alias("in_catalog")).distinct()
    return catalog.join(facts, ["metric", "category"], "full_outer").select(
        "metric", "category", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "units")],
        "first", "last",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("deleted", "unusable")])


def monthly_regrain(t: Tables) -> DataFrame:
    """Stored daily facts summed per month and per year, with the number of daily rows behind each sum."""
    daily = (t.metric_values.filter(F.col("period_type") == C.DAY)
             .select("metric", "category", "org_unit_id", "period_start", stored_number("value").alias("num"))
             .filter(F.col("num").isNotNull()))
    months = daily.groupBy(F.trunc("period_start", "month").alias("period_start"), "metric", "category",
                           "org_unit_id").agg(F.sum("num").alias("value"), F.count(F.lit(1)).alias("days"))
    years = months.groupBy(F.trunc("period_start", "year").alias("period_start"), "metric", "category",
                           "org_unit_id").agg(F.sum("value").alias("value"), F.sum("days").alias("days"))
    def shape(df, grain):
        return df.select(F.lit(grain).alias("grain"), "period_start", "metric", "category", "org_unit_id",
                         F.col("value").cast("double"), F.col("days").cast("bigint"))
    return shape(months, "month").unionByName(shape(years, "year"))
