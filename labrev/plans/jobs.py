"""Named report jobs: each reads the input tables under ``data_dir`` and returns a DataFrame.

Every job takes ``(spark, data_dir)`` and, where it depends on the report
period, an optional :class:`~labrev.config.ReportPeriod` (December 2025, cutoff
day 9, run date 15 December 2025 by default). Nothing is collected: the caller
decides whether to show, write or count the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.config import ReportPeriod, ntz
from labrev.operators import audits, cohorts, diagnostics, followup, names, rollups, sheets, totals
from labrev.operators.classify import classify_business as _classify_business
from labrev.operators.classify import classify_payment_type as _classify_payment_type
from labrev.operators.labels import normalise_labels as _normalise_labels
from labrev.operators.labels import parse_order_dates as _parse_order_dates
from labrev.operators.territory import creator_territory_map as _creator_territory_map
from labrev.operators.territory import fill_territory as _fill_territory
from labrev.operators.territory import join_creator_territory as _join_creator_territory
from labrev.operators.territory import join_physician_territory as _join_physician_territory
from labrev.operators.territory import fill_sources as _fill_sources
from labrev.operators.territory import physician_territory_map as _physician_territory_map
from labrev.plans.pipeline import Audit, audit, cleaned_lines, service_lines
from labrev.plans.pipeline import enriched_orders as _enriched_orders
from labrev.sources.dump import ingest_order_dump as _ingest_order_dump
from labrev.session import shared_dir, stage_table
from labrev.sources.sinks import read_by_manager, write_by_manager
from labrev.sources.tables import ReportInputs

DEFAULT_PERIOD = ReportPeriod()


def _inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs.from_dir(spark, data_dir)


def _audit(spark: SparkSession, data_dir: str, period: ReportPeriod, staged: bool = False) -> Audit:
    """The report's audit; ``staged`` for jobs that branch into several audits."""
    return audit(_inputs(spark, data_dir), period, staged)


# Ingest, classification and territory ---------------------------------------------------

def ingest_order_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Raw Dump table: missing tokens nulled, amount parsed, every row and column kept."""
    return _ingest_order_dump(_inputs(spark, data_dir).order_dump)


def classify_business(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return _classify_business(_ingest_order_dump(inputs.order_dump), inputs.rules)


def classify_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classify_payment_type(_ingest_order_dump(_inputs(spark, data_dir).order_dump))


def creator_territory_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _creator_territory_map(_inputs(spark, data_dir).creator_lookup)


def physician_territory_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _physician_territory_map(_inputs(spark, data_dir).physician_lookup)


def join_creator_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return _join_creator_territory(
        _ingest_order_dump(inputs.order_dump), _creator_territory_map(inputs.creator_lookup)
    )


def join_physician_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    with_creator = _join_creator_territory(
        _ingest_order_dump(inputs.order_dump), _creator_territory_map(inputs.creator_lookup)
    )
    return _join_physician_territory(with_creator, _physician_territory_map(inputs.physician_lookup))


def fill_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fill_territory(join_physician_territory(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_order_dates(_ingest_order_dump(_inputs(spark, data_dir).order_dump))


def normalise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalise_labels(classify_business(spark, data_dir))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_orders(_inputs(spark, data_dir))


# Cleaned orders and cohorts -------------------------------------------------------------

def cleaned_orders(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).cleaned


def cohort_accessioned(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).accessioned


def cohort_ordered(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).ordered


def cohort_problem_case(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).problem_case


def cohort_on_hold(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).on_hold


def orders_this_month(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).this_month


def orders_previous_months(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).previous_months


# Patient audits -------------------------------------------------------------------------

def common_patients(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).common_patients


def matched_patient_lines(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).matched


def duplicate_patients_ordered(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).duplicates_ordered


def duplicate_patients_accessioned(
    spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).duplicates_accessioned


def cancelled_in_ordered(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period).cancelled


def repeat_patients(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).repeat


def repeat_in_accessioned(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).repeat_accessioned


def repeat_in_ordered(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return _audit(spark, data_dir, period, staged=True).repeat_ordered


def patient_return_intervals(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Days from each returning patient's last earlier order of a test to the first one this month."""
    lines = service_lines(_inputs(spark, data_dir), _up_to_cutoff(period))
    return audits.return_intervals(lines, period.month_start)


def returning_patient_audit(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The three returning-patient lists as (audit_check, patient_name, amount)."""
    lists = _audit(spark, data_dir, period, staged=True).returning_lists()
    return audits.audit_findings(lists).drop("test_ordered")


def audit_findings(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """All seven audit lists as one (audit_check, patient_name, test_ordered, amount) table."""
    return audits.audit_findings(_audit(spark, data_dir, period, staged=True).findings_lists())


# Totals ---------------------------------------------------------------------------------

def cohort_totals(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    a = _audit(spark, data_dir, period, staged=True)
    return totals.cohort_totals(a.accessioned, a.ordered)


def deduction_totals(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    a = _audit(spark, data_dir, period, staged=True)
    return totals.deduction_totals(a.matched, a.cancelled, a.duplicates_ordered)


def adjusted_revenue_summary(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Month-to-date revenue: both cohort totals, three deductions and the adjusted total."""
    return _audit(spark, data_dir, period, staged=True).summary


def summary_lines(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return totals.summary_lines(_audit(spark, data_dir, period, staged=True).summary)


# Report tables --------------------------------------------------------------------------

def sheet_accessioned(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return sheets.sheet_accessioned(_audit(spark, data_dir, period).accessioned)


def sheet_ordered(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return sheets.sheet_ordered(_audit(spark, data_dir, period).ordered)


def sheet_problem_case(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return sheets.sheet_problem_case(_audit(spark, data_dir, period).problem_case)


def sheet_on_hold(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return sheets.sheet_on_hold(_audit(spark, data_dir, period).on_hold)


def cleaned_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.cleaned_sheet(enriched_orders(spark, data_dir))


def tagged_cohorts(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every row of the four cohorts once, with its cohort name."""
    return cohorts.tag_cohorts(_audit(spark, data_dir, period).cleaned, period)




# Breakdowns and data-quality views ------------------------------------------------------

def status_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.status_label_map(ingest_order_dump(spark, data_dir))


def amount_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.amount_text_audit(_inputs(spark, data_dir).order_dump)


def unparsed_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unparsed_order_dates(ingest_order_dump(spark, data_dir))


def duplicate_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_dump_rows(ingest_order_dump(spark, data_dir))


def statuses_outside_cohorts(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.statuses_outside_cohorts(_audit(spark, data_dir, period).cleaned, period)


def physician_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return diagnostics.physician_lookup_conflicts(inputs.physician_lookup, _ingest_order_dump(inputs.order_dump))


def creator_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.creator_lookup_conflicts(_inputs(spark, data_dir).creator_lookup)


def orders_without_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.orders_without_territory(enriched_orders(spark, data_dir))


def excluded_orders_by_reason(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.excluded_orders_by_reason(enriched_orders(spark, data_dir), period)


def fanout_revenue_impact(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return diagnostics.fanout_revenue_impact(audit(inputs, period).cleaned, inputs.physician_lookup)


def cancelled_list_coverage(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    a = _audit(spark, data_dir, period, staged=True)
    return diagnostics.cancelled_list_coverage(a.cancelled_patients, a.ordered, a.cancelled)


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.classification_breakdown(enriched_orders(spark, data_dir))


def cohort_revenue_by_territory(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.cohort_revenue_by_territory(tagged_cohorts(spark, data_dir, period))


def daily_cohort_revenue(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.daily_cohort_revenue(tagged_cohorts(spark, data_dir, period))


def free_of_charge_orders(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.free_of_charge_orders(enriched_orders(spark, data_dir), period)


def country_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return diagnostics.country_rule_audit(_ingest_order_dump(inputs.order_dump), inputs.rules)


def category_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.category_rule_audit(ingest_order_dump(spark, data_dir))


def territory_fill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.territory_fill_sources(_fill_sources(join_physician_territory(spark, data_dir)))


def approx_patients_by_territory(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    return diagnostics.approx_patients_by_territory(tagged_cohorts(spark, data_dir, period))


# Summaries per month and per territory --------------------------------------------------

def monthly_adjusted_revenue(spark: SparkSession, data_dir: str, cutoff_day: int = 9, as_of_day: int = 15) -> DataFrame:
    """The adjusted revenue summary of every month with a readable order time, each with its own cutoff."""
    if not 1 <= cutoff_day <= 31 or not 2 <= as_of_day <= 31:
        raise ValueError("cutoff_day must be 1..31 and as_of_day 2..31")
    inputs = _inputs(spark, data_dir)
    month = F.trunc("order_ts", "month").alias("report_month")
    lines = cleaned_lines(inputs, lambda order_ts: order_ts <= rollups.end_of_day(order_ts, cutoff_day))
    staged = stage_table(spark, lines.select(*cohorts.AUDIT_COLUMNS, month), "monthly-cleaned-orders")
    times = _parse_order_dates(_ingest_order_dump(inputs.order_dump)).where(F.col("order_ts").isNotNull())
    return rollups.monthly_adjusted_revenue(staged, times.select(month).distinct(), inputs.cancelled_patients, as_of_day)


def territory_adjusted_revenue(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    a = _audit(spark, data_dir, period, staged=True)
    # Both cohorts lie inside the period, so the staged period lines are enough.
    return rollups.territory_adjusted_revenue(a.period_rows, a.cancelled_patients, period)


# Operations views ---------------------------------------------------------------------

def ordered_backlog_aging(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Ordered-cohort lines, patients and revenue by days waited at the run date."""
    return diagnostics.ordered_backlog_aging(_audit(spark, data_dir, period).ordered, period)


def accession_turnaround_by_site(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Order-to-accession hours per receiving lab for the Accessioned cohort."""
    return diagnostics.accession_turnaround_by_site(_audit(spark, data_dir, period).accessioned)


# Follow-up lists --------------------------------------------------------------------------

def _up_to_cutoff(period: ReportPeriod) -> Callable[[Column], Column]:
    return lambda order_ts: order_ts <= ntz(period.cutoff)


def open_order_followup(
    spark: SparkSession, data_dir: str, followup_dir: str | None = None, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """The billable orders still open, stored so that each manager's part can be read alone.

    ``followup_dir`` must not exist yet; it defaults to a new folder in the shared one.
    """
    followup_dir = followup_dir or f"{shared_dir(spark)}/open-orders-{uuid.uuid4().hex}"
    cleaned = cleaned_lines(_inputs(spark, data_dir), _up_to_cutoff(period))
    write_by_manager(followup.open_orders(cleaned, period), followup_dir)
    return read_by_manager(spark, followup_dir)


def deduction_overlap(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Ordered revenue by which of the matched, duplicate and cancelled deductions touch it."""
    a = _audit(spark, data_dir, period, staged=True)
    return names.deduction_overlap(names.name_totals(a.accessioned, a.ordered, a.cancelled_patients))


def missed_name_matches(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Ordered patients whose spelling keeps them out of a deduction."""
    a = _audit(spark, data_dir, period, staged=True)
    return names.missed_name_matches(names.name_totals(a.accessioned, a.ordered, a.cancelled_patients))


def accession_month_carryover(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Accessioned revenue by order month and accession month."""
    return followup.accession_month_carryover(cleaned_lines(_inputs(spark, data_dir), _up_to_cutoff(period)))


def physician_referral_change(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each physician's orders this month to date against the same days of last month."""
    return followup.physician_referral_change(service_lines(_inputs(spark, data_dir), _up_to_cutoff(period)), period)


def unpaid_revenue_aging(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """What each facility still owes for finished tests, by age at the run date."""
    return followup.unpaid_revenue_aging(service_lines(_inputs(spark, data_dir), _up_to_cutoff(period)), period.as_of)


def discounts_by_facility(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Revenue given away per facility against the usual price of each test."""
    return followup.discounts_by_facility(service_lines(_inputs(spark, data_dir), _up_to_cutoff(period)))


def namesake_deductions(spark: SparkSession, data_dir: str, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Deductions that probably hit different people who share a name."""
    lines = cohorts.tag_cohorts(_audit(spark, data_dir, period).period_rows, period)
    return names.namesake_deductions(lines.where(F.col("cohort").isin("Accessioned", "Ordered")))
