"""Runnable jobs: each takes a Spark session and the folder holding the extracts.

These are the entry points a scheduler or notebook calls. Each returns a DataFrame (nothing is
collected); keyword arguments override the run parameters.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carewatch.config import Params
from carewatch.operators.hierarchy import org_paths
from carewatch.plans import event_reports as E
from carewatch.plans import forecast as FC
from carewatch.plans import journeys as J
from carewatch.plans import metrics as M
from carewatch.plans import overviews as O
from carewatch.plans import people as P
from carewatch.plans import quality as Q
from carewatch.plans import refresh as RF
from carewatch.plans import reports as R
from carewatch.plans import scorecard as SC
from carewatch.session import scratch_path
from carewatch.sources import exports as X
from carewatch.sources import grids as G
from carewatch.sources import ingest as I
from carewatch.sources import store as S
from carewatch.sources.tables import Tables, table_path
from carewatch.streaming import events as ST


def _ctx(spark: SparkSession, location: str, as_of: dt.date | None, days: int | None):
    p = Params()
    if as_of is not None or days is not None:
        p = Params(as_of=as_of or p.as_of, days=p.days if days is None else days)
    return Tables(spark, location), p


# Daily metric families -------------------------------------------------------------------------

def daily_signups(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Registrations, CHW identifications and public subscriptions per unit and day in the window."""
    return M.signups(*_ctx(spark, location, as_of, days))


def daily_conversions(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Registration-subscription pairs per enrollment, at the registration's unit and day."""
    return M.conversions(*_ctx(spark, location, as_of, days))


def conversion_lag_bands(spark: SparkSession, location: str, as_of=None, days=None,
                         band_days: dict[str, int] | None = None) -> DataFrame:
    """Conversion pairs split by whole months between subscription and registration.

    ``band_days`` gives some bands (``m0``, ``m1``, ``m2``, ``m3plus``) their own lookback.
    """
    t, p = _ctx(spark, location, as_of, days)
    if band_days:
        p = dataclasses.replace(p, lag_band_days=tuple(sorted(band_days.items())))
    return M.conversion_lags(t, p)


def gestation_bands(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Registrations banded by days to the recorded due date."""
    return M.gestation_bands(*_ctx(spark, location, as_of, days))


def antenatal_targets(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Targets derived from stored antenatal-visit inputs by the dated rate schedule."""
    return M.antenatal_targets(*_ctx(spark, location, as_of, days))


def age_cohorts(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Registrations banded by the mother's age in days."""
    return M.age_cohorts(*_ctx(spark, location, as_of, days))


def service_ratings(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Service-rating answers per question and satisfaction level."""
    return M.service_ratings(*_ctx(spark, location, as_of, days))


def opt_out_reasons(spark: SparkSession, location: str, as_of=None, days=None,
                    attribute: str | None = None) -> DataFrame:
    """Opt-outs per reason and in total, once per attribute row of the person."""
    t, p = _ctx(spark, location, as_of, days)
    return M.opt_out_reasons(t, p, attribute=attribute)


def helpdesk_feedback(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Helpdesk compliments and complaints per unit and day."""
    return M.helpdesk_feedback(*_ctx(spark, location, as_of, days))


def attributed_opt_outs(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Opt-outs credited to the unit of each signup event in the enrollment."""
    return M.attributed_opt_outs(*_ctx(spark, location, as_of, days))


def nurse_registrations(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """First registration per nurse key."""
    return M.nurse_registrations(*_ctx(spark, location, as_of, days))


def nurse_registrations_by_tier(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """First nurse registrations at national and facility units."""
    return M.nurse_registrations_by_tier(*_ctx(spark, location, as_of, days))


def nurse_registrations_provincial(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """First nurse registrations at depths 2-4, credited to the province."""
    return M.nurse_registrations_provincial(*_ctx(spark, location, as_of, days))


def nurse_opt_outs(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Opt-outs of nurse-key holders with no upper date bound."""
    return M.nurse_opt_outs(*_ctx(spark, location, as_of, days))


def nurse_opt_out_reasons(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Nurse opt-outs per reason, given as code or exact label."""
    return M.nurse_opt_out_reasons(*_ctx(spark, location, as_of, days))


# Reports over the stored facts ------------------------------------------------------------------

def targets_by_subdistrict(spark: SparkSession, location: str, as_of=None, periods: list[str] | None = None,
                           include_nurses: bool = True) -> DataFrame:
    """Registrations against targets per province, district and sub-district, with total rows."""
    t, p = _ctx(spark, location, as_of, None)
    return R.targets_by_subdistrict(t, p, periods=periods, include_nurses=include_nurses)


def targets_by_facility(spark: SparkSession, location: str, as_of=None, root: int | None = None,
                        periods: list[str] | None = None) -> DataFrame:
    """Registrations against targets per district, sub-district and facility under one province."""
    t, p = _ctx(spark, location, as_of, None)
    return R.targets_by_facility(t, p, root=root, periods=periods)


def display_achievement_table(spark: SparkSession, location: str, as_of=None, periods: list[str] | None = None,
                              thousands: str = ",", mark_groups: bool = False) -> DataFrame:
    """The sub-district target table as display text in tree order."""
    return R.display_achievement_table(*_ctx(spark, location, as_of, None), periods=periods, thousands=thousands, mark_groups=mark_groups)


def gestation_national(spark: SparkSession, location: str, as_of=None,
                       periods: list[str] | None = None) -> DataFrame:
    """Gestation bands, shares and warnings for depths 1-3, with the national grouped median."""
    return R.gestation_national(*_ctx(spark, location, as_of, None), periods=periods)


def gestation_drilldown(spark: SparkSession, location: str, as_of=None, root: int | None = None,
                        hide_zero: bool = True, periods: list[str] | None = None) -> DataFrame:
    """Gestation bands for the units below a province, with that province's grouped median."""
    t, p = _ctx(spark, location, as_of, None)
    return R.gestation_drilldown(t, p, root=root, hide_zero=hide_zero, periods=periods)


def helpdesk_satisfaction(spark: SparkSession, location: str, as_of=None,
                          periods: list[str] | None = None) -> DataFrame:
    """Compliments, complaints, satisfaction and a warning for depths 1-3."""
    return R.helpdesk_satisfaction(*_ctx(spark, location, as_of, None), periods=periods)


def nurse_national(spark: SparkSession, location: str, as_of=None,
                   periods: list[str] | None = None) -> DataFrame:
    """Nurse registrations by tier for depths 1-3 with shares of the national value."""
    return R.nurse_national(*_ctx(spark, location, as_of, None), periods=periods)


def nurse_drilldown(spark: SparkSession, location: str, as_of=None, hide_zero: bool = True,
                    root: int | None = None, periods: list[str] | None = None) -> DataFrame:
    """Provincial and facility nurse registrations for depths 2-5 with shares of the parent."""
    t, p = _ctx(spark, location, as_of, None)
    return R.nurse_drilldown(t, p, hide_zero=hide_zero, root=root, periods=periods)


def conversion_funnel(spark: SparkSession, location: str, as_of=None,
                      periods: list[str] | None = None) -> DataFrame:
    """National conversion funnel by channel and lag band."""
    return R.conversion_funnel(*_ctx(spark, location, as_of, None), periods=periods)


def monthly_targets(spark: SparkSession, location: str, as_of=None, root: int | None = None) -> DataFrame:
    """Registrations and target for each of the last twelve months below a root."""
    t, p = _ctx(spark, location, as_of, None)
    return R.monthly_targets(t, p, root=root)


def child_achievement(spark: SparkSession, location: str, as_of=None, root: int | None = None) -> DataFrame:
    """Last month's registrations, target and achievement per child of a root."""
    t, p = _ctx(spark, location, as_of, None)
    return R.child_achievement(t, p, root=root)


def hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Own and subtree totals of every stored series at every unit."""
    return R.hierarchy_rollup(Tables(spark, location))


def metric_slice(spark: SparkSession, location: str, metrics=("registrations", "compliments"), root: int | None = None,
                 periods: list[str] | None = None, by=R.SLICE_AXES) -> DataFrame:
    """Stored facts of some metrics in a subtree and months, summed by metric, category, month and unit or fewer axes."""
    return R.metric_slice(Tables(spark, location), metrics=metrics, root=root, periods=periods, by=by)


def registration_share_of_total(spark: SparkSession, location: str) -> DataFrame:
    """Each province's registrations as a percentage of all provinces."""
    return R.registration_share_of_total(Tables(spark, location))


def rating_satisfaction_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Satisfied share per rating question and province."""
    return R.rating_satisfaction_by_province(Tables(spark, location))


def opt_out_reason_shares(spark: SparkSession, location: str) -> DataFrame:
    """Each opt-out reason's share per province."""
    return R.opt_out_reason_shares(Tables(spark, location))


def conversion_rate_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions, conversions and rate per province, channel and year."""
    return R.conversion_rate_by_province(Tables(spark, location))


def registrations_year_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Stored registrations per province, one column per year."""
    return R.registrations_year_pivot(Tables(spark, location))


# Overviews, event reports and data quality ------------------------------------------------------

def national_overview(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """One-row national summary of cumulative totals and the latest data date."""
    return O.national_overview(*_ctx(spark, location, as_of, None))


def nurse_overview(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """One-row nurse summary over the last five years."""
    return O.nurse_overview(*_ctx(spark, location, as_of, None))


def data_freshness(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Latest day with data before ``as_of`` per stage."""
    return O.data_freshness(*_ctx(spark, location, as_of, None))


def unique_phones(spark: SparkSession, location: str) -> DataFrame:
    """Distinct phone numbers overall and per programme."""
    return O.unique_phones(Tables(spark, location))


def active_facilities(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Facilities by month of first registration, and cumulatively."""
    return O.active_facilities(*_ctx(spark, location, as_of, None))


def report_months(spark: SparkSession, location: str, as_of=None, include_current: bool = False) -> DataFrame:
    """Report months from the report start to the month before ``as_of``."""
    t, p = _ctx(spark, location, as_of, None)
    return O.report_months(t, p, include_current=include_current)


def helpdesk_listing(spark: SparkSession, location: str, as_of=None, kind: str = "compliment",
                     root: int | None = None, periods: list[str] | None = None) -> DataFrame:
    """Numbered listing of helpdesk events of a kind with response days."""
    t, p = _ctx(spark, location, as_of, None)
    return E.helpdesk_listing(t, p, kind=kind, root=root, periods=periods)


def complaints_pivot(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Complaints of the last twelve months by province, district, year and month."""
    return E.complaints_pivot(*_ctx(spark, location, as_of, None))


def helpdesk_crosstab(spark: SparkSession, location: str, as_of=None, rows=("province", "district"), columns: str = "month_name",
                      agg: str = "avg", kind: str = "complaint", months: int = 12, periods: list[str] | None = None) -> DataFrame:
    """Complaints or other helpdesk events crossed by freely chosen axes, by default mean response days per district and month."""
    t, p = _ctx(spark, location, as_of, None)
    return E.helpdesk_crosstab(t, p, rows=rows, columns=columns, agg=agg, kind=kind, months=months, periods=periods)


def feedback_trend(spark: SparkSession, location: str, as_of=None, root: int | None = None) -> DataFrame:
    """Compliment and complaint events per month over the last six months."""
    return E.feedback_trend(*_ctx(spark, location, as_of, None), root=root)


def complaints_by_unit(spark: SparkSession, location: str, as_of=None, level: int = 2,
                       root: int | None = None) -> DataFrame:
    """Complaint events per month and unit at a level over the last six months."""
    t, p = _ctx(spark, location, as_of, None)
    return E.complaints_by_unit(t, p, level=level, root=root)


def event_ancestry(spark: SparkSession, location: str) -> DataFrame:
    """Helpdesk events with the names of their unit's ancestors."""
    return E.event_ancestry(Tables(spark, location))


def event_counts_by_field(spark: SparkSession, location: str, stage: str = "helpdesk",
                          field: str = "helpdesk_category", root: int | None = None,
                          periods: list[str] | None = None, where: dict[str, str] | None = None,
                          by=("month", "org_unit_id", "value")) -> DataFrame:
    """Events of a stage by month, unit and field value, or fewer of these axes."""
    return E.event_counts_by_field(Tables(spark, location), stage=stage, field=field, root=root, periods=periods,
                                   where=where, by=by)


def stage_counts_by_province_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly event counts per stage and province, dense."""
    return E.stage_counts_by_province_month(Tables(spark, location))


def response_time_by_province(spark: SparkSession, location: str) -> DataFrame:
    """Answered share and mean response days per province and month."""
    return E.response_time_by_province(Tables(spark, location))


def approx_response_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of response days per province."""
    return E.approx_response_quantiles(Tables(spark, location))


def approx_active_enrollments(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct enrollments with events per province and month."""
    return E.approx_active_enrollments(Tables(spark, location))


def late_event_report(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """Events received too late for the window refresh, per stage and month."""
    return E.late_event_report(Tables(spark, location), days=days)


def field_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Events of each stage with and without each field."""
    return Q.field_completeness(Tables(spark, location))


def never_registered_enrollments(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments with CHW or public events that never registered."""
    return Q.never_registered_enrollments(Tables(spark, location))


def invalid_field_values(spark: SparkSession, location: str) -> DataFrame:
    """Unusable field values by field and reason."""
    return Q.invalid_field_values(Tables(spark, location))


def conflicting_event_fields(spark: SparkSession, location: str) -> DataFrame:
    """Events holding one field in several rows."""
    return Q.conflicting_event_fields(Tables(spark, location))


def orphan_events(spark: SparkSession, location: str) -> DataFrame:
    """Events without enrollment, person, unit or time, per stage."""
    return Q.orphan_events(Tables(spark, location))


def dedupe_program_events(spark: SparkSession, location: str, conflicts_path: str | None = None) -> DataFrame:
    """One row per event with its copy count; disagreeing copies are written to a side table."""
    deduped, conflicts = Q.dedupe_program_events(Tables(spark, location).program_events)
    conflicts.write.mode("errorifexists").parquet(conflicts_path or scratch_path(spark, "event-conflicts"))
    return deduped


# Store, refresh and sources ---------------------------------------------------------------------

def _working_store(spark: SparkSession, t: Tables, store: str | None) -> str:
    """The store to merge into: the given one, or a new store made from the extracted facts."""
    if store is not None:
        return store
    return S.init_store(t.metric_values, scratch_path(spark, "store"))


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def refresh_metrics(spark: SparkSession, location: str, as_of=None, days=None, store: str | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Recount every series over the window, merge into the store and return the audit log."""
    t, p = _ctx(spark, location, as_of, days)
    return RF.refresh(t, p, _working_store(spark, t, store), run_ts or _now())


def restate_signups(spark: SparkSession, location: str, as_of=None, days=None, store: str | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Recount the window's daily signups, merge them and return their audit rows."""
    t, p = _ctx(spark, location, as_of, days)
    return RF.restate_signups(t, p, _working_store(spark, t, store), run_ts or _now())


def merged_signup_store(spark: SparkSession, location: str, as_of=None, days=None, store: str | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """The store after merging the window's daily signups."""
    t, p = _ctx(spark, location, as_of, days)
    path = _working_store(spark, t, store)
    RF.restate_signups(t, p, path, run_ts or _now())
    return S.read_store(spark, path).select(
        "metric", "category", "period_type", "period_start", "org_unit_id", "value", "stored_by", "followup", "deleted")


def purge_opt_out_history(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The store without any opt-out series, written as a new store version."""
    t = Tables(spark, location)
    return RF.purge(t, t.metric_values, target or scratch_path(spark, "purged-store"))


def backfill_signups(spark: SparkSession, location: str, as_of=None, target: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Full-history recount of daily signups; the store with those series replaced is written to ``target``."""
    t, p = _ctx(spark, location, as_of, None)
    return RF.backfill_signups(t, p, t.metric_values, target or scratch_path(spark, "backfilled-store"),
                              run_ts or _now())


def stale_signup_facts(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Stored daily signup counts that a full recount contradicts."""
    return RF.stale_signup_facts(*_ctx(spark, location, as_of, None))


def resolve_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stored facts with catalog and calendar ids."""
    return RF.resolve_fact_keys(Tables(spark, location))


def store_series_coverage(spark: SparkSession, location: str) -> DataFrame:
    """How much of each series the store holds."""
    return RF.store_series_coverage(Tables(spark, location))


def monthly_regrain(spark: SparkSession, location: str) -> DataFrame:
    """Stored daily facts re-aggregated by month and year."""
    return RF.monthly_regrain(Tables(spark, location))


def read_exported_grids(spark: SparkSession, location: str, mismatches_path: str | None = None) -> DataFrame:
    """Exported result grids as one named cell per row and header; height mismatches go to a side table."""
    grids = Tables(spark, location).exported_grids
    G.height_mismatches(grids).write.mode("errorifexists").parquet(
        mismatches_path or scratch_path(spark, "grid-height-mismatches"))
    return G.grid_cells(grids)


def export_registrations(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Registration events with due and birth dates, also written as CSV and JSON."""
    t = Tables(spark, location)
    extract = X.registrations_extract(t.program_events, t.event_values)
    return X.write_extract(extract, out or scratch_path(spark, "registrations-extract"))


def ingest_program_data(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validated canonical copies of the extracts with quarantined key breakers, and the counts."""
    return I.ingest(spark, location, out or scratch_path(spark, "canonical"))


def streaming_event_ingest(spark: SparkSession, location: str, canonical: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Read the events as a stream and append each event once to a month-partitioned canonical table."""
    canonical = canonical or scratch_path(spark, "canonical-events")
    query = ST.start_event_ingest(ST.event_stream(spark, table_path(location, "program_events")), canonical,
                                  checkpoint or scratch_path(spark, "ingest-checkpoint"))
    query.awaitTermination()
    return ST.read_canonical(spark, canonical).select(*ST.EVENT_COLS)


def streaming_daily_signups(spark: SparkSession, location: str, store: str | None = None,
                            canonical: str | None = None, checkpoint: str | None = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily signup counts kept current from the event stream, merged into the stored facts; returns the counts."""
    t = Tables(spark, location)
    store = _working_store(spark, t, store)
    canonical = canonical or scratch_path(spark, "stream-events")
    series = RF.catalog_series(t, [RF.SIGNUP_FAMILY])
    source, folder = table_path(location, "program_events"), checkpoint or scratch_path(spark, "signups-checkpoint")
    ingest = ST.start_event_ingest(ST.event_stream(spark, source), canonical, f"{folder}/events")
    counts = ST.start_daily_signups(ST.event_stream(spark, source), t.enrollments, store, series, f"{folder}/counts", run_ts or _now())
    ingest.awaitTermination()
    counts.awaitTermination()
    return ST.streamed_signups(spark, canonical, t.enrollments, store)


def org_unit_paths(spark: SparkSession, location: str) -> DataFrame:
    """Depth, root-to-unit path and l1..l5 of every unit, rebuilt from parent links."""
    return org_paths(Tables(spark, location).org_units)


def helpdesk_operator_load(spark: SparkSession, location: str) -> DataFrame:
    """Helpdesk events, answered events and mean response days per operator and month."""
    return E.helpdesk_operator_load(Tables(spark, location))


def opt_out_lag_bands(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Opt-outs per unit and month by whole months since the enrollment's first registration."""
    return E.opt_out_lag_bands(*_ctx(spark, location, as_of, days))


def silent_facilities(spark: SparkSession, location: str, as_of=None, months: int = 3) -> DataFrame:
    """Facilities without registrations in the last whole months, with their last registration."""
    t, p = _ctx(spark, location, as_of, None)
    return O.silent_facilities(t, p, months=months)


def rating_response_trend(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """National monthly answers and satisfied share per rating question, from the events."""
    return E.rating_response_trend(*_ctx(spark, location, as_of, days))


def registration_languages(spark: SparkSession, location: str, as_of=None, days=None) -> DataFrame:
    """Window registrations per province and preferred language, with consent counts and shares."""
    return E.registration_languages(*_ctx(spark, location, as_of, days))


def shared_person_keys(spark: SparkSession, location: str) -> DataFrame:
    """Phone numbers and nurse keys held by more than one person, with their holders' programmes."""
    return Q.shared_person_keys(Tables(spark, location))


# People, placement and scorecards ----------------------------------------------------------------

def link_duplicate_persons(spark: SparkSession, location: str) -> DataFrame:
    """Person records grouped by shared phones and nurse keys, with the enrollments of each group."""
    return P.link_duplicate_persons(Tables(spark, location))


def active_subscribers(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Enrollments getting messages per province and month: opening, joined, departed, closing."""
    return P.active_subscribers(*_ctx(spark, location, as_of, None))


def overdue_baby_switches(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Enrollments past the due date that still get pregnancy messages."""
    return P.overdue_baby_switches(*_ctx(spark, location, as_of, None))


def import_exported_events(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Exported grids loaded into one typed event table at ``out``, each event by its newest export."""
    path = out or scratch_path(spark, "exported-events")
    G.exported_events(Tables(spark, location).exported_grids).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def place_unallocated_events(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Outcome of placing every unallocated event; the corrected event table is written to ``out``."""
    outcomes, events = P.place_unallocated_events(Tables(spark, location))
    events.write.mode("errorifexists").parquet(out or scratch_path(spark, "placed-events"))
    return outcomes


def unit_scorecard(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Registrations of every unit and month against target, last month and last year."""
    return SC.unit_scorecard(*_ctx(spark, location, as_of, None))


def antenatal_reporting_rates(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Share of each district's open facilities that sent each antenatal input, per month."""
    return SC.antenatal_reporting_rates(*_ctx(spark, location, as_of, None))


def registration_forecast(spark: SparkSession, location: str, as_of=None, months: int = 6) -> DataFrame:
    """Expected registrations per province in the coming months, with the error of past forecasts."""
    t, p = _ctx(spark, location, as_of, None)
    return FC.registration_forecast(t, p, months=months)


def stage_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Which event follows which within enrollments, how often and after how many days."""
    return J.stage_transitions(Tables(spark, location))


def subscription_survival(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Share of each province's subscribers who still subscribe after each week."""
    return J.subscription_survival(*_ctx(spark, location, as_of, None))


def registered_pregnancies(spark: SparkSession, location: str) -> DataFrame:
    """Pregnancies per person, each with the registrations that belong to it."""
    return J.registered_pregnancies(Tables(spark, location))


def suspect_antenatal_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Stored antenatal inputs far from the unit's usual value, or that contradict each other."""
    return Q.suspect_antenatal_inputs(Tables(spark, location))
