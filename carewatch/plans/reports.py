"""Reports over the stored facts, rolled up the org tree.

A unit's value is the sum of stored values on the unit and on all of its descendants. Stored
values are text; rows whose trimmed text is not a decimal number are skipped. Sums are kept as
exact decimals and returned as doubles; percentages are rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch import config as C
from carewatch.config import Params
from carewatch.functions.dates import add_months, first_of_month
from carewatch.functions.values import NUMBER, display_number, percent, stored_number
from carewatch.operators.analysis import in_periods, mark_group_starts, pivot_table
from carewatch.operators.hierarchy import ancestors
from carewatch.operators.ordering import number_rows
from carewatch.plans.tree import tree_of
from carewatch.sources.tables import Tables

def stored(t: Tables, metrics=None, start: dt.date | None = None, before: dt.date | None = None,
           through: dt.date | None = None, periods: list[str] | None = None) -> DataFrame:
    """Numeric stored facts: (metric, category, period_type, period_start, org_unit_id, num).

    ``start <= period_start``, and ``< before`` or ``<= through``. ``periods`` (``yyyy`` or
    ``yyyyMM`` texts), when given, replaces this range. Filters reach the scan.
    """
    mv = t.metric_values
    if periods is not None:
        mv = mv.filter(in_periods("period_start", periods))
        start = before = through = None
    if metrics is not None:
        mv = mv.filter(F.col("metric").isin(list(metrics)))
    if start is not None:
        mv = mv.filter(F.col("period_start") >= F.lit(start))
    if before is not None:
        mv = mv.filter(F.col("period_start") < F.lit(before))
    if through is not None:
        mv = mv.filter(F.col("period_start") <= F.lit(through))
    return (mv.select("metric", "category", "period_type", "period_start", "org_unit_id",
                      stored_number("value").alias("num"))
            .filter(F.col("num").isNotNull()))


def subtree_sums(facts: DataFrame, tree: DataFrame, columns: dict[str, str | list[str]],
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Wide subtree totals per unit: for each output column, the sum of its metrics' values.

    Adds ``<column>__rows`` (stored rows behind the sum; 0 means the value is missing). Facts are
    summed per unit before being spread to ancestors, so the spread grows with units only.
    """
    aggs = []
    for name, metrics in columns.items():
        ms = [metrics] if isinstance(metrics, str) else list(metrics)
        hit = F.col("metric").isin(ms)
        aggs += [F.sum(F.when(hit, F.col("num"))).alias(name),
                 F.count(F.when(hit, F.lit(1))).alias(f"{name}__rows")]
    per_unit = facts.groupBy(F.col("org_unit_id").alias("__unit"), *keys).agg(*aggs)
    spread = per_unit.join(ancestors(tree).withColumnRenamed("org_unit_id", "__unit"), "__unit", "inner")
    out = []
    for name in columns:
        out += [F.sum(name).alias(name), F.sum(f"{name}__rows").alias(f"{name}__rows")]
    return spread.groupBy(F.col("ancestor_id").alias("org_unit_id"), *keys).agg(*out)


def dense(units: DataFrame, sums: DataFrame, columns, keep=()) -> DataFrame:
    """Every listed unit gets a row; missing sums become 0 (``__rows`` stay available)."""
    joined = units.join(sums, "org_unit_id", "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast(NUMBER).alias(c) for c in columns]
    rows = [F.coalesce(F.col(f"{c}__rows"), F.lit(0)).alias(f"{c}__rows") for c in columns]
    return joined.select("org_unit_id", *keep, *cols, *rows)


def _dbl(*names: str) -> list[Column]:
    return [F.col(n).cast("double").alias(n) for n in names]


def lowest_province(t: Tables) -> int:
    """Default drill-down root: the lowest-id depth-2 unit that is not the unallocated unit."""
    row = (tree_of(t).filter((F.col("depth") == 2) & ~F.coalesce(F.col("is_unallocated"), F.lit(False)))
           .agg(F.min("org_unit_id").alias("id")).first())
    return row["id"]


def tree_root(t: Tables) -> int:
    """The root of the tree (the lowest id among depth-1 units)."""
    return tree_of(t).filter(F.col("depth") == 1).agg(F.min("org_unit_id").alias("id")).first()["id"]


def subtree(t: Tables, root: int) -> DataFrame:
    """Ids of a unit and of all units below it."""
    return tree_of(t).filter(F.array_contains("path", F.lit(root))).select("org_unit_id")


def _report_end(p: Params) -> dt.date:
    return first_of_month(p.as_of)


# Targets -------------------------------------------------------------------------------------

TARGET_COLUMNS = {
    "registrations": "registrations",
    "nurse_provincial": "nurse_registrations_provincial",
    "nurse_facility": "nurse_registrations_facility",
    "prior_year_visits": "prior_year_first_visits",
    "target": "target_prior_year_first_visits",
}


def _achievement(df: DataFrame) -> DataFrame:
    return df.withColumn("achievement", percent(F.col("registrations"), F.col("target"), 1)).withColumn(
        "empty", (F.col("registrations") == 0) & (F.col("prior_year_visits") == 0))


def targets_by_subdistrict(t: Tables, p: Params, start: dt.date = C.REPORT_START, periods: list[str] | None = None,
                           include_nurses: bool = True) -> DataFrame:
    """Registrations against targets for every province, district and sub-district.

    Adds a grand-total row (null unit and depth): registrations over all depth-2 units including
    the unallocated one; the other sums over the other depth-2 units; facts on the root are left
    out. Achievement is ``100 x registrations / target`` to one decimal, null without a target.
    The two nurse columns are left out without ``include_nurses``.
    """
    tree = tree_of(t)
    facts = stored(t, TARGET_COLUMNS.values(), start=start, before=_report_end(p), periods=periods)
    sums = subtree_sums(facts, tree, TARGET_COLUMNS)
    units = tree.filter(F.col("depth").between(2, 4)).select("org_unit_id", "depth", "is_unallocated")
    rows = dense(units, sums, TARGET_COLUMNS, keep=("depth", "is_unallocated"))
    provinces = rows.filter(F.col("depth") == 2)
    regular = ~F.coalesce(F.col("is_unallocated"), F.lit(False))
    total = provinces.groupBy().agg(
        F.sum("registrations").alias("registrations"),
        *[F.coalesce(F.sum(F.when(regular, F.col(c))), F.lit(0)).cast(NUMBER).alias(c)
          for c in TARGET_COLUMNS if c != "registrations"])
    total = total.select(F.lit(None).cast("bigint").alias("org_unit_id"), F.lit(None).cast("int").alias("depth"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast(NUMBER).alias(c) for c in TARGET_COLUMNS])
    body = rows.select("org_unit_id", F.col("depth").cast("int").alias("depth"), *TARGET_COLUMNS)
    out = _achievement(body.unionByName(total))
    shown = [c for c in TARGET_COLUMNS if include_nurses or not c.startswith("nurse_")]
    return out.select("org_unit_id", "depth", *_dbl(*shown), "achievement", "empty")


def targets_by_facility(t: Tables, p: Params, root: int | None = None, start: dt.date = C.REPORT_START,
                        periods: list[str] | None = None) -> DataFrame:
    """Registrations against targets for every district, sub-district and facility under a province.

    The total row sums the district rows.
    """
    root = lowest_province(t) if root is None else root
    cols = {k: v for k, v in TARGET_COLUMNS.items() if k in ("registrations", "prior_year_visits", "target")}
    tree = tree_of(t)
    facts = stored(t, cols.values(), start=start, before=_report_end(p), periods=periods)
    sums = subtree_sums(facts, tree, cols)
    units = (tree.filter(F.col("depth").between(3, 5) & F.array_contains("path", F.lit(root)))
             .select("org_unit_id", "depth"))
    rows = dense(units, sums, cols, keep=("depth",))
    total = (rows.filter(F.col("depth") == 3).groupBy()
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(NUMBER).alias(c) for c in cols])
             .select(F.lit(None).cast("bigint").alias("org_unit_id"), F.lit(None).cast("int").alias("depth"), *cols))
    body = rows.select("org_unit_id", F.col("depth").cast("int").alias("depth"), *cols)
    out = _achievement(body.unionByName(total))
    return out.select("org_unit_id", "depth", *_dbl(*cols), "achievement", "empty")


def display_achievement_table(t: Tables, p: Params, periods: list[str] | None = None, thousands: str = ",",
                              mark_groups: bool = False) -> DataFrame:
    """The sub-district target table as display text in tree order.

    Numbers are rounded half up to one decimal, grouped by thousands, a trailing ``.0`` dropped
    and zero blank; achievement keeps its decimal and gets a ``%``. Order: each province followed
    by its districts, each district by its sub-districts (siblings by id); the unallocated unit
    after the provinces; the grand total last. ``thousands`` separates the groups of digits, and
    ``mark_groups`` adds ``group_start``, true on the first row of each province, where its name is shown.
    """
    rows = targets_by_subdistrict(t, p, periods=periods)
    tree = tree_of(t).select("org_unit_id", "l2", "l3", "l4", "is_unallocated")
    keyed = rows.join(tree, "org_unit_id", "left").select(
        "*", F.col("org_unit_id").isNull().alias("__total"),
        F.coalesce(F.col("is_unallocated"), F.lit(False)).alias("__unallocated"))
    order = [F.col("__total").asc(), F.col("__unallocated").asc(), F.col("l2").asc_nulls_first(),
             F.col("l3").asc_nulls_first(), F.col("l4").asc_nulls_first()]
    numbered = number_rows(keyed, order)
    ach = F.when(F.col("achievement").isNotNull(),
                 F.concat(F.format_number(F.round(F.col("achievement").cast(NUMBER), 1), 1), F.lit("%")))
    shown = ["row_no", "org_unit_id", *[display_number(F.col(c), thousands=thousands).alias(c) for c in ("registrations", "prior_year_visits", "target")],
             ach.alias("achievement")]
    if mark_groups:
        return mark_group_starts(numbered, ["l2"], ["row_no"]).select(*shown, "group_start")
    return numbered.select(*shown)


# Gestation -----------------------------------------------------------------------------------

GESTATION_COLUMNS = {"low": "gestation_low", "mid": "gestation_mid", "high": "gestation_high"}


def grouped_median(low: Column, mid: Column, high: Column):
    """Band holding the middle registration and, for the middle band, an estimate in weeks.

    ``p = (N + 1) / 2``; the first band whose running count reaches ``p`` holds the median. Inside
    the middle band the estimate is ``21 + 1.2 x (p - low) / mid`` weeks, to one decimal.
    """
    n = low + mid + high
    pos = (n + 1) / 2
    band = (F.when(low >= pos, F.lit("low")).when(low + mid >= pos, F.lit("mid"))
            .when(n >= pos, F.lit("high")))
    weeks = F.when(band == "mid", F.round(
        F.lit(C.MEDIAN_START_WEEKS).cast(NUMBER)
        + F.lit(C.MEDIAN_WIDTH_WEEKS).cast(NUMBER) * F.try_divide(pos - low, mid), 1).cast("double"))
    return band, weeks


def _gestation_rows(units: DataFrame, sums: DataFrame, median_of: DataFrame, median_key: str) -> DataFrame:
    rows = dense(units, sums, GESTATION_COLUMNS, keep=("depth", median_key))
    total = F.col("low") + F.col("mid") + F.col("high")
    band, weeks = grouped_median(F.col("m_low"), F.col("m_mid"), F.col("m_high"))
    med = median_of.select(F.col("org_unit_id").alias(median_key),
                           *[F.coalesce(F.col(c), F.lit(0)).cast(NUMBER).alias(f"m_{c}") for c in GESTATION_COLUMNS])
    return (rows.join(med, median_key, "left")
            .select("org_unit_id", F.col("depth").cast("int").alias("depth"), *_dbl("low", "mid", "high"),
                    *[percent(F.col(c), total, 1).alias(f"{c}_share") for c in GESTATION_COLUMNS],
                    F.when(F.col("low__rows") > 0, (F.col("mid") + F.col("high")) > F.col("low")).alias("warning"),
                    band.alias("median_band"), weeks.alias("median_weeks")))


def gestation_national(t: Tables, p: Params, start: dt.date = C.REPORT_START,
                       periods: list[str] | None = None) -> DataFrame:
    """Gestation band counts and shares for the country, provinces and districts.

    Warning when the upper two bands exceed the first (null when the first is missing); the
    national grouped median is repeated on every row.
    """
    tree = tree_of(t)
    facts = stored(t, GESTATION_COLUMNS.values(), start=start, before=_report_end(p), periods=periods)
    sums = subtree_sums(facts, tree, GESTATION_COLUMNS)
    units = tree.filter(F.col("depth").between(1, 3)).select("org_unit_id", "depth", "l1")
    roots = sums.join(tree.filter(F.col("depth") == 1).select("org_unit_id"), "org_unit_id", "inner")
    return _gestation_rows(units, sums, roots, "l1")


def gestation_drilldown(t: Tables, p: Params, root: int | None = None, hide_zero: bool = True,
                        start: dt.date = C.REPORT_START, periods: list[str] | None = None) -> DataFrame:
    """Gestation bands for the units at depths 3-5 below a province, with that province's median."""
    root = lowest_province(t) if root is None else root
    tree = tree_of(t)
    facts = stored(t, GESTATION_COLUMNS.values(), start=start, before=_report_end(p), periods=periods)
    sums = subtree_sums(facts, tree, GESTATION_COLUMNS)
    # The root's id read from each unit's own path keeps the median join an equi-join on a column.
    root_in_path = F.element_at("path", F.array_position("path", F.lit(root)).cast("int"))
    units = (tree.filter(F.col("depth").between(3, 5) & F.array_contains("path", F.lit(root)))
             .select("org_unit_id", "depth", root_in_path.alias("root_id")))
    roots = sums.filter(F.col("org_unit_id") == F.lit(root))
    out = _gestation_rows(units, sums, roots, "root_id")
    if hide_zero:
        out = out.filter(~((F.col("depth") == 5) & (F.col("low") + F.col("mid") + F.col("high") == 0)))
    return out


# Helpdesk ------------------------------------------------------------------------------------

def helpdesk_satisfaction(t: Tables, p: Params, start: dt.date = C.MOTHER_START,
                          periods: list[str] | None = None) -> DataFrame:
    """Compliments, complaints, satisfaction % and a warning for the country, provinces and districts.

    The warning (complaints at least as many as compliments) is null when either count is missing.
    """
    cols = {"compliments": "compliments", "complaints": "complaints"}
    tree = tree_of(t)
    facts = stored(t, cols.values(), start=start, before=_report_end(p), periods=periods)
    sums = subtree_sums(facts, tree, cols)
    units = tree.filter(F.col("depth").between(1, 3)).select("org_unit_id", "depth")
    rows = dense(units, sums, cols, keep=("depth",))
    both = F.col("compliments") + F.col("complaints")
    return rows.select(
        "org_unit_id", F.col("depth").cast("int").alias("depth"), *_dbl("compliments", "complaints"),
        percent(F.col("compliments"), both, 1, zero_as=0).alias("satisfaction"),
        F.when((F.col("compliments__rows") > 0) & (F.col("complaints__rows") > 0),
               F.col("complaints") >= F.col("compliments")).alias("warning"))


# Nurses --------------------------------------------------------------------------------------

NURSE_TIERS = {
    "national": "nurse_registrations_national",
    "provincial": "nurse_registrations_provincial",
    "facility": "nurse_registrations_facility",
}


def nurse_national(t: Tables, p: Params, start: dt.date = C.NURSE_START, periods: list[str] | None = None) -> DataFrame:
    """Nurse registrations by tier for the country, provinces and districts, with national shares."""
    tree = tree_of(t)
    facts = stored(t, NURSE_TIERS.values(), start=start, through=p.as_of, periods=periods)
    sums = subtree_sums(facts, tree, NURSE_TIERS)
    units = tree.filter(F.col("depth").between(1, 3)).select("org_unit_id", "depth", "l1")
    rows = dense(units, sums, NURSE_TIERS, keep=("depth", "l1"))
    cols = list(NURSE_TIERS) + ["total"]
    rows = rows.withColumn("total", F.col("national") + F.col("provincial") + F.col("facility"))
    root = rows.filter(F.col("depth") == 1).select(F.col("org_unit_id").alias("l1"),
                                                   *[F.col(c).alias(f"root_{c}") for c in cols])
    return rows.join(root, "l1", "left").select(
        "org_unit_id", F.col("depth").cast("int").alias("depth"), *_dbl(*cols),
        *[percent(F.col(c), F.col(f"root_{c}"), 0, zero_as=0).alias(f"{c}_share") for c in cols])


def nurse_drilldown(t: Tables, p: Params, hide_zero: bool = True, start: dt.date = C.NURSE_START,
                    root: int | None = None, periods: list[str] | None = None) -> DataFrame:
    """Provincial and facility nurse registrations at depths 2-5, each with its share of the parent.

    ``root`` limits the rows to that unit and the units below it; shares still refer to each parent.
    """
    cols_in = {k: v for k, v in NURSE_TIERS.items() if k != "national"}
    tree = tree_of(t)
    facts = stored(t, cols_in.values(), start=start, through=p.as_of, periods=periods)
    sums = subtree_sums(facts, tree, cols_in)
    everyone = tree.filter(F.col("depth").isNotNull()).select(
        "org_unit_id", "depth", F.element_at("path", F.col("depth") - 1).alias("parent"))
    rows = dense(everyone, sums, cols_in, keep=("depth", "parent"))
    cols = list(cols_in) + ["total"]
    rows = rows.withColumn("total", F.col("provincial") + F.col("facility"))
    parents = rows.select(F.col("org_unit_id").alias("parent"), *[F.col(c).alias(f"p_{c}") for c in cols])
    out = (rows.filter(F.col("depth").between(2, 5)).join(parents, "parent", "left")
           .select("org_unit_id", F.col("depth").cast("int").alias("depth"), *_dbl(*cols),
                   *[percent(F.col(c), F.col(f"p_{c}"), 0, zero_as=0).alias(f"{c}_share") for c in cols]))
    if root is not None:
        out = out.join(subtree(t, root), "org_unit_id", "left_semi")
    if hide_zero:
        out = out.filter(~((F.col("depth") == 5) & (F.col("total") == 0)))
    return out


# Funnel --------------------------------------------------------------------------------------

LAG_BANDS = ("m0", "m1", "m2", "m3plus")


def conversion_funnel(t: Tables, p: Params, start: dt.date = C.MOTHER_START, periods: list[str] | None = None) -> DataFrame:
    """National conversion funnel: 3 channels (chw, public, all) x 5 bands (four lag bands and all).

    Shares: a band's share of its channel's conversions; for band ``all`` the channel's share of
    all conversions. Rate (band ``all`` only): conversions per subscription. Percentages to one
    decimal, half up; a zero denominator gives 0.
    """
    channels = ("chw", "public")
    metrics = ["registrations", "chw_identifications", "public_subscriptions"] + [
        f"{ch}_conversions_{b}" for ch in channels for b in LAG_BANDS]
    facts = stored(t, metrics, start=start, through=p.as_of, periods=periods)
    sums = facts.groupBy().agg(*[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("num"))), F.lit(0))
                                 .cast(NUMBER).alias(m) for m in metrics])
    conv = {(ch, b): F.col(f"{ch}_conversions_{b}") for ch in channels for b in LAG_BANDS}
    for ch in channels:
        conv[(ch, "all")] = sum((conv[(ch, b)] for b in LAG_BANDS), F.lit(0))
    for b in LAG_BANDS + ("all",):
        conv[("all", b)] = conv[("chw", b)] + conv[("public", b)]
    subs = {"chw": F.col("chw_identifications"), "public": F.col("public_subscriptions")}
    subs["all"] = subs["chw"] + subs["public"]
    rows = []
    for ch in ("chw", "public", "all"):
        for b in LAG_BANDS + ("all",):
            share_den = conv[("all", "all")] if b == "all" else conv[(ch, "all")]
            rate = percent(conv[(ch, b)], subs[ch], 1, zero_as=0) if b == "all" else F.lit(None).cast("double")
            rows.append(F.struct(
                F.lit(ch).alias("channel"), F.lit(b).alias("band"),
                conv[(ch, b)].cast("double").alias("conversions"), subs[ch].cast("double").alias("subscriptions"),
                F.col("registrations").cast("double").alias("registrations"),
                percent(conv[(ch, b)], share_den, 1, zero_as=0).alias("share"), rate.alias("rate")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Dashboards ----------------------------------------------------------------------------------

def _months(spark, first: dt.date, count: int) -> DataFrame:
    """``count`` consecutive month starts from ``first`` (a calendar dimension built from the parameters)."""
    return spark.range(count).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def monthly_targets(t: Tables, p: Params, root: int | None = None) -> DataFrame:
    """Registrations and target for each of the twelve whole months before ``as_of``'s month.

    Summed over every child of ``root`` and their descendants; facts on ``root`` itself are left out.
    """
    root = tree_root(t) if root is None else root
    first = add_months(first_of_month(p.as_of), -12)
    tree = tree_of(t)
    below = tree.filter(F.array_contains("path", F.lit(root)) & (F.col("org_unit_id") != F.lit(root))).select("org_unit_id")
    facts = (stored(t, ["registrations", "target_prior_year_first_visits"], start=first, before=first_of_month(p.as_of))
             .join(below, "org_unit_id", "left_semi"))
    sums = facts.groupBy(F.trunc("period_start", "month").alias("month")).agg(
        F.sum(F.when(F.col("metric") == "registrations", F.col("num"))).alias("registrations"),
        F.sum(F.when(F.col("metric") == "target_prior_year_first_visits", F.col("num"))).alias("target"))
    return (_months(t.spark, first, 12).join(sums, "month", "left")
            .select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("registrations", "target")]))


def child_achievement(t: Tables, p: Params, root: int | None = None) -> DataFrame:
    """Last month's registrations, target and achievement for each child unit of ``root``."""
    root = tree_root(t) if root is None else root
    last = add_months(first_of_month(p.as_of), -1)
    cols = {"registrations": "registrations", "target": "target_prior_year_first_visits"}
    tree = tree_of(t)
    facts = stored(t, cols.values(), start=last, before=first_of_month(p.as_of))
    sums = subtree_sums(facts, tree, cols)
    children = tree.filter(F.col("parent_id") == F.lit(root)).select("org_unit_id")
    rows = dense(children, sums, cols)
    return rows.select("org_unit_id", *_dbl("registrations", "target"),
                       percent(F.col("registrations"), F.col("target"), 1).alias("achievement"))


# Rollups and slices --------------------------------------------------------------------------

def hierarchy_rollup(t: Tables) -> DataFrame:
    """Every stored series at every unit: ``own`` (facts on the unit) and ``total`` (its subtree).

    Deleted rows count. Rows exist where the subtree holds at least one stored row.
    """
    mv = t.metric_values.select("metric", "category", "org_unit_id", stored_number("value").alias("num"))
    per_unit = mv.groupBy("org_unit_id", "metric", "category").agg(
        F.sum("num").alias("v"), F.count(F.lit(1)).alias("n"))
    spread = per_unit.withColumnRenamed("org_unit_id", "__unit").join(
        ancestors(tree_of(t)).withColumnRenamed("org_unit_id", "__unit"), "__unit", "inner")
    own = F.col("ancestor_id") == F.col("__unit")
    return (spread.groupBy(F.col("ancestor_id").alias("org_unit_id"), "metric", "category")
            .agg(F.coalesce(F.sum(F.when(own, F.col("v"))), F.lit(0)).cast("double").alias("own"),
                 F.coalesce(F.sum("v"), F.lit(0)).cast("double").alias("total")))


SLICE_AXES = ("metric", "category", "month", "org_unit_id")


def metric_slice(t: Tables, metrics=("registrations", "compliments"), root: int | None = None,
                 first_month: dt.date = dt.date(2019, 1, 1), last_month: dt.date = dt.date(2019, 12, 1),
                 periods: list[str] | None = None, by=SLICE_AXES) -> DataFrame:
    """Stored facts of some metrics in a subtree and month range, summed by the axes in ``by``.

    ``periods`` (``yyyy`` or ``yyyyMM`` texts), when given, replaces the month range.
    """
    root = lowest_province(t) if root is None else root
    facts = (stored(t, metrics, start=first_month, before=add_months(last_month, 1), periods=periods)
             .join(subtree(t, root), "org_unit_id", "left_semi"))
    return (facts.withColumn("month", F.trunc("period_start", "month")).groupBy(*by)
            .agg(F.sum("num").cast("double").alias("value")))


def _by_province(t: Tables, facts: DataFrame, keys=()) -> DataFrame:
    """Facts credited to their depth-2 ancestor (``org_unit_id`` becomes the province).

    Facts are summed per unit first; the per-unit sums are then mapped to the province.
    """
    per_unit = facts.groupBy("org_unit_id", "metric", *keys).agg(F.sum("num").alias("num"), F.count(F.lit(1)).alias("n"))
    prov = tree_of(t).filter(F.col("depth") >= 2).select("org_unit_id", F.col("l2").alias("province"))
    return (per_unit.join(prov, "org_unit_id", "inner")
            .groupBy(F.col("province").alias("org_unit_id"), "metric", *keys)
            .agg(F.sum("num").alias("num"), F.sum("n").alias("n")))


def provinces(t: Tables) -> DataFrame:
    return tree_of(t).filter(F.col("depth") == 2).select("org_unit_id", "name", "l1")


def registration_share_of_total(t: Tables) -> DataFrame:
    """Each province's registrations (all periods) as a percentage of the sum over provinces."""
    sums = _by_province(t, stored(t, ["registrations"]))
    rows = provinces(t).join(sums.select("org_unit_id", "num"), "org_unit_id", "left").select(
        "org_unit_id", "l1", F.coalesce(F.col("num"), F.lit(0)).cast(NUMBER).alias("registrations"))
    everything = Window.partitionBy()  # one row per province
    return rows.select("org_unit_id", F.col("registrations").cast("double").alias("registrations"),
                       percent(F.col("registrations"), F.sum("registrations").over(everything), 2, zero_as=0).alias("share"))


def rating_satisfaction_by_province(t: Tables) -> DataFrame:
    """Share of satisfied answers per rating question and province."""
    sums = _by_province(t, stored(t, C.RATING_FIELDS), keys=("category",))
    satisfied = F.col("category").isin("satisfied", "very_satisfied")
    agg = sums.groupBy("org_unit_id", F.col("metric").alias("question")).agg(
        F.sum("num").alias("answers"), F.coalesce(F.sum(F.when(satisfied, F.col("num"))), F.lit(0)).alias("satisfied"))
    return agg.select("org_unit_id", "question", *_dbl("answers", "satisfied"),
                      percent(F.col("satisfied"), F.col("answers"), 1, zero_as=0).alias("share"))


def opt_out_reason_shares(t: Tables) -> DataFrame:
    """Each opt-out reason's share of the six reasons per province."""
    reasons = [f"opt_outs_{C.series_name(v)}" for v in C.OPT_OUT_REASONS.values()]
    sums = _by_province(t, stored(t, reasons))
    unit = Window.partitionBy("org_unit_id")
    return sums.select("org_unit_id", F.col("metric").alias("reason"), F.col("num").cast("double").alias("opt_outs"),
                       percent(F.col("num"), F.sum("num").over(unit), 1, zero_as=0).alias("share"))


def conversion_rate_by_province(t: Tables) -> DataFrame:
    """Per province, channel and year: subscriptions, conversions and their rate."""
    used = {"chw_identifications": ("chw", "subscriptions"), "public_subscriptions": ("public", "subscriptions"),
            "chw_conversions": ("chw", "conversions"), "public_conversions": ("public", "conversions")}
    facts = stored(t, used).withColumn("year", F.year("period_start").cast("int"))
    sums = _by_province(t, facts, keys=("year",))
    channel = F.when(F.col("metric").startswith("chw"), F.lit("chw")).otherwise(F.lit("public"))
    is_sub = F.col("metric").isin("chw_identifications", "public_subscriptions")
    agg = sums.groupBy("org_unit_id", channel.alias("channel"), "year").agg(
        F.coalesce(F.sum(F.when(is_sub, F.col("num"))), F.lit(0)).alias("subscriptions"),
        F.coalesce(F.sum(F.when(~is_sub, F.col("num"))), F.lit(0)).alias("conversions"))
    return agg.select("org_unit_id", "channel", "year", *_dbl("subscriptions", "conversions"),
                      percent(F.col("conversions"), F.col("subscriptions"), 1).alias("rate"))


def registrations_year_pivot(t: Tables, years=range(2014, 2021)) -> DataFrame:
    """Stored registrations per province, one column per year and a total."""
    years = list(years)
    facts = stored(t, ["registrations"]).withColumn("year", F.year("period_start"))
    sums = _by_province(t, facts, keys=("year",))
    wide = pivot_table(sums, ["org_unit_id"], "year", years, "num", agg="sum")
    totals = sums.groupBy("org_unit_id").agg(F.sum("num").alias("all_years"))
    return (provinces(t).join(wide, "org_unit_id", "left").join(totals, "org_unit_id", "left")
            .select("org_unit_id", "name", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years],
                    F.coalesce(F.col("all_years"), F.lit(0)).cast("double").alias("total")))
