"""Billable cleaned orders and the four month-to-date status cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.config import (
    BILLABLE_PAYMENT_TYPES,
    SERVICE,
    STATUS_ACCESSIONED,
    STATUS_ON_HOLD,
    STATUS_ORDERED,
    STATUS_PROBLEM_CASE,
    ReportPeriod,
    ntz,
)
from labrev.functions.text import contains_service
from labrev.operators.classify import payment_type


# The columns that the cohorts, patient audits and totals read from the cleaned orders.
AUDIT_COLUMNS = ("patient_name", "test_ordered", "amount", "status_clean", "order_ts", "accession_ts")


def may_be_billable() -> Column:
    """What a billable service line's own columns always meet, whatever the rule lists hold."""
    free = F.coalesce(F.col("payment_status") == "FOC", F.lit(False))
    return contains_service(F.col("sample_category")) & ~free & payment_type().isin(*BILLABLE_PAYMENT_TYPES)


def is_billable_service() -> Column:
    """Clean business line Service and a billable payment type (B2B, B2C or Other)."""
    return (F.col("business_clean") == SERVICE) & F.col("payment_type").isin(*BILLABLE_PAYMENT_TYPES)


def cleaned_orders(enriched: DataFrame, period: ReportPeriod) -> DataFrame:
    """Billable service lines ordered up to the cutoff, de-duplicated over whole rows.

    There is no lower date bound, and a null order time fails. The distinct runs
    over every column, extra dump columns included, so lookup copies of one line
    merge only when their final manager and region agree.
    """
    return enriched.where((F.col("order_ts") <= ntz(period.cutoff)) & is_billable_service()).distinct()


def final_date() -> Column:
    """Accession time, or order time when the accession time is missing."""
    return F.coalesce("accession_ts", "order_ts")


def accessioned_condition(period: ReportPeriod) -> Column:
    return (F.col("status_clean") == STATUS_ACCESSIONED) & period.in_period(F.col("order_ts"))


def ordered_condition(period: ReportPeriod) -> Column:
    """Ordered or Collected, from month start to the end of the day before the run date.

    Cleaned orders already stop at the cutoff, so the earlier bound applies.
    """
    ts = F.col("order_ts")
    window = (ts >= ntz(period.month_start)) & (ts <= ntz(period.yesterday_end)) & (ts <= ntz(period.cutoff))
    return F.col("status_clean").isin(*STATUS_ORDERED) & window


def problem_case_condition(period: ReportPeriod) -> Column:
    return (F.col("status_clean") == STATUS_PROBLEM_CASE) & period.in_period(F.col("order_ts"))


def on_hold_condition(period: ReportPeriod) -> Column:
    return (F.col("status_clean") == STATUS_ON_HOLD) & period.in_period(F.col("order_ts"))


def cohort_accessioned(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Accessioned lines of the period, cut on order time, with their display date."""
    return cleaned.where(accessioned_condition(period)).withColumn("final_date", final_date())


def cohort_ordered(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Lines still waiting to be accessioned. Cleaned rows are already distinct."""
    return cleaned.where(ordered_condition(period))


def cohort_problem_case(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    return cleaned.where(problem_case_condition(period))


def cohort_on_hold(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """``On-Hold`` with a hyphen only; ``On Hold`` belongs to no cohort."""
    return cleaned.where(on_hold_condition(period))


def cohort_label(period: ReportPeriod) -> Column:
    """The cohort a cleaned row falls in, or null; the four cohorts are disjoint."""
    return (
        F.when(accessioned_condition(period), "Accessioned")
        .when(ordered_condition(period), "Ordered")
        .when(problem_case_condition(period), "Problem Case")
        .when(on_hold_condition(period), "On-Hold")
    )


def tag_cohorts(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Every cohort row once, with a ``cohort`` column: one pass instead of four filters."""
    return cleaned.withColumn("cohort", cohort_label(period)).where(F.col("cohort").isNotNull())


def orders_this_month(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Cleaned lines of the report month, any status."""
    return cleaned.where(period.in_month(F.col("order_ts")))


def orders_previous_months(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Cleaned lines ordered before the report month, any status, with no lower bound.

    Because the cutoff lies inside the report month, this and
    :func:`orders_this_month` split the cleaned lines exactly.
    """
    return cleaned.where(F.col("order_ts") < ntz(period.month_start))
