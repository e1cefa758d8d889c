"""Adjusted revenue summaries per report month and per sales territory.

Months are audited each on its own, in one pass over the data: every audit join
also matches on the month. Territories share the audits of the period, and each
deduction counts in one territory. No loop over months or territories runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.config import STATUS_ACCESSIONED, STATUS_ORDERED, ReportPeriod
from labrev.functions.money import TOTAL_TYPE
from labrev.operators import audits, cohorts, totals


def _keyed_summary(accessioned: DataFrame, ordered: DataFrame, cancelled_patients: DataFrame, keys: list[str]) -> DataFrame:
    matched = audits.matched_patient_lines(accessioned, ordered, keys)
    cancelled = audits.cancelled_in_ordered(ordered, cancelled_patients, keys)
    duplicates = audits.duplicate_patients(ordered, keys)
    return totals.revenue_summary(accessioned, ordered, matched, cancelled, duplicates, keys)


def end_of_day(ts: Column, day: int) -> Column:
    """23:59:59 on that day of each time's month; a shorter month ends on its last day."""
    last = F.least(F.lit(day), F.dayofmonth(F.last_day(ts)))
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), last, F.lit(23), F.lit(59), F.lit(59))


def monthly_adjusted_revenue(lines: DataFrame, months: DataFrame, cancelled_patients: DataFrame, as_of_day: int = 15) -> DataFrame:
    """The adjusted revenue summary of every month, each with its own cutoff.

    ``lines`` are the cleaned lines up to the cutoff of their month, with
    ``report_month``: a month's cohorts only hold lines ordered inside it, so each
    line belongs to one month. ``months`` lists all months; those without cohort
    rows have zero totals. The run date is ``as_of_day`` of each month.
    """
    status, ts = F.col("status_clean"), F.col("order_ts")
    accessioned = lines.where(status == STATUS_ACCESSIONED)
    ordered = lines.where(status.isin(*STATUS_ORDERED) & (ts <= end_of_day(ts, as_of_day - 1)))
    summary = _keyed_summary(accessioned, ordered, cancelled_patients, ["report_month"])
    filled = [F.coalesce(F.col(c), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in totals.SUMMARY_COLUMNS]
    return months.join(summary, "report_month", "left").select("report_month", *filled)


def _with_territory(found: DataFrame, ordered: DataFrame, accessioned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row of an audit list with the one territory whose Ordered, or else Accessioned, lines hold it.

    Of several territories the smallest by region, then manager, gets the row; nulls come last.
    """
    place = F.struct("late", F.col("region").isNull().alias("no_region"), "region", F.col("asm").isNull().alias("no_asm"), "asm")
    lines = ordered.withColumn("late", F.lit(0)).unionByName(accessioned.withColumn("late", F.lit(1)))
    owners = lines.groupBy(*columns).agg(F.min(place).alias("place")).select("place.asm", "place.region", *columns)
    return audits.semi_join_null_safe(owners, found, columns)


def territory_adjusted_revenue(cleaned: DataFrame, cancelled_patients: DataFrame, period: ReportPeriod) -> DataFrame:
    """The adjusted revenue summary per (asm, region); every column adds up to the summary of the period.

    Patients are audited over the whole period, as one may be booked in several
    territories. Each deduction then counts in exactly one of them. A null
    manager or region is a territory of its own.
    """
    accessioned = cohorts.cohort_accessioned(cleaned, period)
    ordered = cohorts.cohort_ordered(cleaned, period)
    a, o = (audits.named(c.select("asm", "region", *audits.LINE)) for c in (accessioned, ordered))
    matched = _with_territory(audits.matched_patient_lines(accessioned, ordered), o, a, audits.LINE)
    cancelled = _with_territory(audits.cancelled_in_ordered(ordered, cancelled_patients), o, a, audits.PAIR)
    duplicates = _with_territory(audits.duplicate_patients(ordered), o, a, audits.LINE)
    return totals.revenue_summary(accessioned, ordered, matched, cancelled, duplicates, ["asm", "region"])
