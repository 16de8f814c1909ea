"""Job entry points: each reads its named input tables from a folder and runs one report.

Every function takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet``
files, and returns the report as a DataFrame. Jobs that publish a table write it under
the session's work folder (``ledgerloom.session.work_dir``) and return the table as
read back from storage.

Run-date parameters come from the session setting ``ledgerloom.run_date``
(``yyyy-MM-dd``) and default to today's date in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import awards, budget, funding, operating_plan, reconciliation, subaward_review, subawards
from ledgerloom.session import materialize, output_path, source_tag
from ledgerloom.sources import writers
from ledgerloom.sources.tables import Tables

RUN_DATE_CONF = "ledgerloom.run_date"


def run_date(spark: SparkSession) -> str:
    """The run date of this session: ``ledgerloom.run_date`` if set, else today (UTC)."""
    configured = spark.conf.get(RUN_DATE_CONF, None)
    if configured:
        _dt.date.fromisoformat(configured)
        return configured
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def _publish(spark: SparkSession, df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a published table (replacing the previous one) and return it as stored."""
    path = output_path(spark, name, source_tag(folder))
    writers.publish(df, path)
    return writers.read_published(spark, path)


# ---- awards -----------------------------------------------------------------------

def obligation_areas(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.obligation_areas(t.obligations, t.spsd_areas)


def award_master(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.award_master(t.obligations, t.spsd_areas)


def award_office_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Award master with GH office assignment, published as the award reference table."""
    t = Tables(spark, folder)
    master = awards.award_master(t.obligations, t.spsd_areas)
    return _publish(spark, awards.award_office_assignment(master, t.subaward_history), "award_reference", folder)


def coding_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.coding_audit(awards.award_master(t.obligations, t.spsd_areas), t.award_register)


def report_as_of_dates(spark: SparkSession, folder: str) -> DataFrame:
    return awards.report_as_of_dates(Tables(spark, folder).obligations)


def unmapped_program_areas(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.unmapped_program_areas(t.obligations, t.spsd_areas)


def award_obligation_totals(spark: SparkSession, folder: str) -> DataFrame:
    return awards.award_obligation_totals(Tables(spark, folder).obligations)


def obligation_extract_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return awards.obligation_extract_overlap(Tables(spark, folder).obligations)


def awards_without_subawards(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.awards_without_subawards(t.obligations, t.subaward_history, t.subaward_current)


# ---- budget -----------------------------------------------------------------------

def budget_partner_view(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return budget.budget_partner_view(t.budget_lines, t.operating_units, t.partner_types)


def mechanism_areas(spark: SparkSession, folder: str) -> DataFrame:
    return budget.mechanism_areas(Tables(spark, folder).budget_lines)


def budget_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched budget matrix, published as the matrix table."""
    t = Tables(spark, folder)
    return _publish(spark, budget.budget_matrix(t.budget_lines, t.operating_units, t.partner_types), "budget_matrix", folder)


def mechanism_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mechanism rollup, published sorted as the mechanisms table."""
    t = Tables(spark, folder)
    rollup = budget.mechanism_rollup(t.budget_lines, t.operating_units, t.partner_types)
    published = _publish(spark, budget.mechanism_rollup_sorted(rollup), "mechanisms", folder)
    return budget.mechanism_rollup_sorted(published)  # files are read back in no order


def tbd_mechanisms_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return budget.tbd_mechanisms_by_cycle(budget.mechanism_rollup(t.budget_lines, t.operating_units, t.partner_types))


def budget_area_long(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_area_long(Tables(spark, folder).budget_lines)


def budget_duns_profile(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_duns_profile(Tables(spark, folder).budget_lines)


def budget_funding_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_funding_category_profile(Tables(spark, folder).budget_lines)


def partner_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return budget.partner_type_conflicts(Tables(spark, folder).partner_types)


def budget_unknown_units(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return budget.budget_unknown_units(t.budget_lines, t.operating_units)


def budget_funding_by_unit_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return budget.budget_funding_by_unit_cycle(Tables(spark, folder).budget_lines)


def local_funding_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return budget.local_funding_share(t.budget_lines, t.partner_types)


def mechanism_partner_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return budget.mechanism_partner_transitions(Tables(spark, folder).budget_lines)


# ---- operating plan -----------------------------------------------------------------

def plan_versions(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.plan_versions(Tables(spark, folder).plan_lines)


def hp_status_clean(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.hp_status_clean(Tables(spark, folder).hp_status)


def tbd_status_clean(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.tbd_status_clean(Tables(spark, folder).tbd_status)


def tracker_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.tracker_duplicates(Tables(spark, folder).hp_status)


def _plan_flagged(t: Tables) -> DataFrame:
    return operating_plan.plan_status_flagged(t.plan_lines, t.cross_bureau, t.spsd_areas, t.hp_status, t.tbd_status)


def _plan_enriched(t: Tables) -> DataFrame:
    return operating_plan.attach_award_vendor(_plan_flagged(t), t.award_register)


def plan_status_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _plan_enriched(Tables(spark, folder))


def plan_status_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Plan status tracker: the full table is published, the key columns are returned."""
    full = operating_plan.plan_status_tracker_full(_plan_enriched(Tables(spark, folder)))
    published = _publish(spark, full, "plan_tracker", folder)
    return published.select(*operating_plan.TRACKER_COLUMNS)


def plan_approved_only(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.plan_approved_only(Tables(spark, folder).plan_lines)


def plan_variance_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.plan_variance_by_unit(Tables(spark, folder).plan_lines)


def plan_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.plan_key_duplicates(Tables(spark, folder).plan_lines)


def plan_rejected_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected IM numbers, written to the quarantine table."""
    rejected = operating_plan.plan_rejected_ids(Tables(spark, folder).plan_lines)
    return _publish(spark, rejected, "plan_quarantine", folder)


def plan_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    tracker = operating_plan.plan_status_tracker(_plan_enriched(Tables(spark, folder)))
    return operating_plan.plan_status_summary(tracker)


def tbd_mechanisms_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return operating_plan.tbd_mechanisms_by_unit(_plan_flagged(Tables(spark, folder)))


def cross_bureau_overrides(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return operating_plan.cross_bureau_overrides(t.plan_lines, t.cross_bureau, t.spsd_areas)


def vendor_lookup_fanout(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return operating_plan.vendor_lookup_fanout(_plan_flagged(t), t.award_register)


def tracker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return operating_plan.tracker_coverage(t.plan_lines, t.hp_status, t.tbd_status)


# ---- cross-subject ------------------------------------------------------------------

def award_plan_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconciliation.award_plan_reconciliation(t.plan_lines, t.obligations)


def plan_budget_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconciliation.plan_budget_reconciliation(t.budget_lines, t.plan_lines)


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconciliation.lookup_key_conflicts(t.operating_units, t.spsd_areas, t.cross_bureau, t.award_register)


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconciliation.vendor_name_variants(t.obligations, t.award_register, t.subaward_history, t.subaward_current)


# ---- subawards ----------------------------------------------------------------------

def new_subawards(spark: SparkSession, folder: str) -> DataFrame:
    """New-subaward review queue, saved as the snapshot of the run date."""
    t = Tables(spark, folder)
    rows = subawards.new_subawards(t.subaward_current, t.subaward_history)
    day = run_date(spark)
    root = output_path(spark, "new_subawards", source_tag(folder))
    writers.write_dated_snapshot(rows, root, day, subawards.NEW_SUBAWARD_SCHEMA)
    return spark.read.parquet(f"{root}/run_date={day}").select(*subawards.NEW_SUBAWARD_COLUMNS)


def new_awards(spark: SparkSession, folder: str) -> DataFrame:
    """New GH awards, appended in log order to the new-awards log; returns this run's rows."""
    t = Tables(spark, folder)
    rows = materialize(subawards.new_awards(t.subaward_current, t.subaward_history, run_date(spark)), "new-awards")
    log = output_path(spark, "new_awards_log", source_tag(folder))
    writers.append_rows(subawards.new_awards_log_order(rows), log, subawards.NEW_AWARDS_SCHEMA)
    return subawards.new_awards_log_order(rows)


def subaward_extract_clean(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_extract_clean(Tables(spark, folder).subaward_current)


def subaward_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current subawards upserted into the history, written as the merged history table."""
    t = Tables(spark, folder)
    merged = subawards.subaward_history_merge(t.subaward_current, t.subaward_history)
    return _publish(spark, merged, "subaward_history_merged", folder)


def subaward_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subawards.subaward_changes(t.subaward_current, t.subaward_history)


def late_reported_subawards(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subawards.late_reported_subawards(t.subaward_current, t.subaward_history)


def subaward_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_duplicate_rows(Tables(spark, folder).subaward_current)


def subaward_totals_by_award(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_totals_by_award(Tables(spark, folder).subaward_current)


def subaward_localization_share(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_localization_share(Tables(spark, folder).subaward_current)


def subaward_monthly_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_monthly_amounts(Tables(spark, folder).subaward_current)


def subaward_cumulative_by_award(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_cumulative_by_award(Tables(spark, folder).subaward_current)


def award_office_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subawards.award_office_drift(t.subaward_current, t.subaward_history)


def officer_review_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    queue = subawards.new_subawards(t.subaward_current, t.subaward_history)
    fresh = subawards.new_awards(t.subaward_current, t.subaward_history, run_date(spark))
    return subawards.officer_review_load(queue, fresh)


def top_awards_by_subawards(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.top_awards_by_subawards(Tables(spark, folder).subaward_current)


def subaward_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_amount_outliers(Tables(spark, folder).subaward_current)


def approx_subawardee_counts(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.approx_subawardee_counts(Tables(spark, folder).subaward_current)


def subaward_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subaward_amount_quantiles(Tables(spark, folder).subaward_current)


def approx_top_subawardees(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.approx_top_subawardees(Tables(spark, folder).subaward_current)


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subawards.review_sample(subawards.new_subawards(t.subaward_current, t.subaward_history))


def subawardee_award_components(spark: SparkSession, folder: str) -> DataFrame:
    return subawards.subawardee_award_components(Tables(spark, folder).subaward_current)


# ---- learned suggestions --------------------------------------------------------------

def partner_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested partner types for budget mechanisms whose looked-up type is TBD or missing."""
    from ledgerloom.plans import models

    t = Tables(spark, folder)
    return models.partner_type_model(t.budget_lines, t.operating_units, t.partner_types)


def mechanism_status_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested final statuses for plan lines where the status rules resolve none."""
    from ledgerloom.plans import models

    return models.mechanism_status_model(_plan_enriched(Tables(spark, folder)))


def vendor_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One entity id per organization across vendor, subawardee and partner names."""
    from ledgerloom.plans import entities

    t = Tables(spark, folder)
    return entities.vendor_entity_resolution(
        t.obligations, t.award_register, t.subaward_history, t.subaward_current, t.partner_types, t.budget_lines, t.plan_lines)


def mechanism_area_funding(spark: SparkSession, folder: str) -> DataFrame:
    return budget.mechanism_area_funding(Tables(spark, folder).budget_lines)


def award_register_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.award_register_drift(awards.award_master(t.obligations, t.spsd_areas), t.award_register)


def award_entity_obligations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return awards.award_entity_obligations(t.obligations, t.spsd_areas)


def subaward_officer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subawards.subaward_officer_mismatch(t.subaward_current, t.subaward_history)


def award_reference_changes(spark: SparkSession, folder: str) -> DataFrame:
    return awards.award_reference_changes(Tables(spark, folder).award_reference_runs)


def award_reference_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the award reference table of every run, oldest first; returns the table as readers find it."""
    runs = Tables(spark, folder).award_reference_runs
    path = output_path(spark, "award_reference_by_run", source_tag(folder))
    dates = [r.run_date for r in runs.select("run_date").distinct().orderBy("run_date").collect()]  # a version each
    for day in dates or [None]:
        writers.publish(runs.where(F.col("run_date") == F.lit(day)), path)
    return writers.read_published(spark, path)


def known_subawards_in_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subaward_review.known_subawards_in_queue(t.subaward_current, t.subaward_history)


def subaward_file_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """The exported subawards with what the award reference table says about their awards, published for the review."""
    t = Tables(spark, folder)
    reference = awards.award_office_assignment(awards.award_master(t.obligations, t.spsd_areas), t.subaward_history)
    return _publish(spark, subaward_review.prepared_subawards(t.subaward_current, reference), "subaward_file", folder)


def subaward_office_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested offices for queued subawards; the accuracy on history rows kept apart is written beside them."""
    from ledgerloom.plans import offices

    t = Tables(spark, folder)
    suggested, accuracy = offices.suggested_offices(subawards.unseen_subawards(t.subaward_current, t.subaward_history), t.subaward_history)
    writers.write_dated_snapshot(accuracy, output_path(spark, "office_suggestion_accuracy", source_tag(folder)), run_date(spark))
    return suggested


def award_local_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return funding.award_local_passthrough(t.obligations, t.subaward_current)


def organization_net_funding(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return funding.organization_net_funding(t.obligations, t.subaward_current)


def unnumbered_obligation_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return funding.unnumbered_obligation_recovery(Tables(spark, folder).obligations)


def office_subawards_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return funding.office_subawards_as_of(t.subaward_current, t.award_reference_runs)
