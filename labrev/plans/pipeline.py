"""The report pipeline: dump -> enriched -> cleaned -> cohorts -> audits -> summary."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.config import BusinessRules, ReportPeriod, ntz
from labrev.functions.dates import date_layouts, parse_timestamp
from labrev.operators import audits, cohorts, totals
from labrev.operators.classify import classify_business, classify_payment_type
from labrev.operators.labels import normalise_labels, parse_order_dates
from labrev.operators.territory import (
    creator_territory_map,
    fill_territory,
    join_each_territory,
    join_creator_territory,
    join_physician_territory,
    physician_territory_map,
)
from labrev.session import stage_table
from labrev.sources.dump import ingest_order_dump
from labrev.sources.tables import ReportInputs


def territory_joined(ingested: DataFrame, creator_lookup: DataFrame, physician_lookup: DataFrame) -> DataFrame:
    """Dump rows with the creator's asm and region and every physician fallback (before filling)."""
    with_creator = join_creator_territory(ingested, creator_territory_map(creator_lookup))
    return join_physician_territory(with_creator, physician_territory_map(physician_lookup))


def enrich(
    ingested: DataFrame, creator_lookup: DataFrame, physician_lookup: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Ingested dump rows plus business, payment_type, asm, region, three times and clean labels.

    Rows multiply for physicians listed several times in their lookup; nothing is
    filtered out. Works on batch and streaming DataFrames alike.
    """
    classified = classify_payment_type(classify_business(ingested, rules))
    territory = fill_territory(territory_joined(classified, creator_lookup, physician_lookup))
    return normalise_labels(parse_order_dates(territory))


def enriched_orders(inputs: ReportInputs) -> DataFrame:
    return enrich(ingest_order_dump(inputs.order_dump), inputs.creator_lookup, inputs.physician_lookup, inputs.rules)


def service_lines(inputs: ReportInputs, ordered: Callable[[Column], Column]) -> DataFrame:
    """Billable service lines whose order time meets ``ordered``, each different dump row once.

    Rows are filtered and de-duplicated by the dump's own columns before anything is
    joined or derived, so the one shuffle carries few rows and no derived columns.
    """
    dump = ingest_order_dump(inputs.order_dump)
    order_ts = parse_timestamp(F.col("order_created_date"), date_layouts(dump.sparkSession))
    lines = dump.where(cohorts.may_be_billable() & ordered(order_ts)).distinct()
    classified = classify_payment_type(classify_business(lines, inputs.rules))
    return normalise_labels(parse_order_dates(classified)).where(cohorts.is_billable_service())


def cleaned_lines(inputs: ReportInputs, ordered: Callable[[Column], Column]) -> DataFrame:
    """:func:`service_lines` with the columns of the enriched orders, once for each territory a line can have."""
    lines = service_lines(inputs, ordered)
    placed = join_each_territory(
        lines, creator_territory_map(inputs.creator_lookup), physician_territory_map(inputs.physician_lookup)
    )
    columns = [f"`{c}`" for c in lines.columns]
    derived = columns.index("`payment_type`") + 1
    return placed.select(*columns[:derived], "asm", "region", *columns[derived:])


def earlier_pairs(inputs: ReportInputs, period: ReportPeriod) -> DataFrame:
    """Distinct (patient, amount) of billable service lines from before the report month.

    Neither the lookups nor whole-row de-duplication can change these pairs, so
    the history is read in a few columns and never joined to the lookups.
    """
    dump = ingest_order_dump(inputs.order_dump)
    order_ts = parse_timestamp(F.col("order_created_date"), date_layouts(dump.sparkSession))
    earlier = dump.where(cohorts.may_be_billable() & (order_ts < ntz(period.month_start)))
    lines = normalise_labels(classify_payment_type(classify_business(earlier, inputs.rules)))
    return lines.where(cohorts.is_billable_service()).select(*audits.PAIR).distinct()


@dataclass(frozen=True)
class Audit:
    """Every table of one report run, derived lazily from one cleaned table.

    All cohorts and the current side of the returning-patient check come from
    the cleaned lines of the period (month start to cutoff), a small slice of
    the cleaned orders. With ``staged`` set, that slice is computed once and
    written to the shared folder before the audits branch from it, in the columns
    that audits and totals read. Otherwise every branch is planned from the dump,
    which suits single-table jobs.
    """

    cleaned: DataFrame
    cancelled_patients: DataFrame
    period: ReportPeriod
    staged: bool = False
    earlier: Callable[[], DataFrame] | None = None

    @cached_property
    def period_rows(self) -> DataFrame:
        rows = self.cleaned.where(self.period.in_period(F.col("order_ts")))
        if self.staged:
            return stage_table(rows.sparkSession, rows.select(*cohorts.AUDIT_COLUMNS, "asm", "region"), "period-cleaned-orders")
        return rows

    @property
    def accessioned(self) -> DataFrame:
        return cohorts.cohort_accessioned(self.period_rows, self.period)

    @property
    def ordered(self) -> DataFrame:
        return cohorts.cohort_ordered(self.period_rows, self.period)

    @property
    def problem_case(self) -> DataFrame:
        return cohorts.cohort_problem_case(self.period_rows, self.period)

    @property
    def on_hold(self) -> DataFrame:
        return cohorts.cohort_on_hold(self.period_rows, self.period)

    @property
    def this_month(self) -> DataFrame:
        return cohorts.orders_this_month(self.period_rows, self.period)

    @property
    def previous_months(self) -> DataFrame:
        return cohorts.orders_previous_months(self.cleaned, self.period)

    @property
    def common_patients(self) -> DataFrame:
        return audits.common_patients(self.accessioned, self.ordered)

    @property
    def matched(self) -> DataFrame:
        return audits.matched_patient_lines(self.accessioned, self.ordered)

    @property
    def duplicates_ordered(self) -> DataFrame:
        return audits.duplicate_patients(self.ordered)

    @property
    def duplicates_accessioned(self) -> DataFrame:
        return audits.duplicate_patients(self.accessioned)

    @property
    def cancelled(self) -> DataFrame:
        return audits.cancelled_in_ordered(self.ordered, self.cancelled_patients)

    @cached_property
    def repeat(self) -> DataFrame:
        earlier = self.previous_months if self.earlier is None else self.earlier()
        found = audits.repeat_patients(self.this_month, earlier)
        return stage_table(found.sparkSession, found, "repeat-patients") if self.staged else found

    @property
    def repeat_accessioned(self) -> DataFrame:
        return audits.repeat_in_cohort(self.accessioned, self.repeat)

    @property
    def repeat_ordered(self) -> DataFrame:
        return audits.repeat_in_cohort(self.ordered, self.repeat)

    @property
    def summary(self) -> DataFrame:
        return totals.revenue_summary(
            self.accessioned, self.ordered, self.matched, self.cancelled, self.duplicates_ordered
        )

    def returning_lists(self) -> dict[str, DataFrame]:
        return {
            "repeat": self.repeat,
            "repeat_accessioned": self.repeat_accessioned,
            "repeat_ordered": self.repeat_ordered,
        }

    def findings_lists(self) -> dict[str, DataFrame]:
        return {
            "matched": self.matched,
            "duplicate_ordered": self.duplicates_ordered,
            "duplicate_accessioned": self.duplicates_accessioned,
            "cancelled": self.cancelled,
            **self.returning_lists(),
        }


def audit(inputs: ReportInputs, period: ReportPeriod, staged: bool = False) -> Audit:
    return Audit(
        cleaned=cleaned_lines(inputs, lambda order_ts: order_ts <= ntz(period.cutoff)),
        cancelled_patients=inputs.cancelled_patients,
        period=period,
        staged=staged,
        earlier=lambda: earlier_pairs(inputs, period),
    )
