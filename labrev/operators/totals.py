"""Cohort totals, deductions and the adjusted month-to-date revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.functions.money import TOTAL_TYPE, rupees_text, total

SUMMARY_COLUMNS = (
    "accessioned_total",
    "ordered_total",
    "matched_total",
    "cancelled_total",
    "duplicate_total",
    "deductions",
    "adjusted_ordered_total",
)

# Printed summary lines: (line number, label, summary column).
SUMMARY_LINES = (
    (1, "Accessioned Total", "accessioned_total"),
    (2, "Ordered Total (original)", "ordered_total"),
    (3, "Matched Patients", "matched_total"),
    (4, "Cancelled Patients", "cancelled_total"),
    (5, "Duplicate Patient Name", "duplicate_total"),
    (6, "Ordered Total (adjusted)", "adjusted_ordered_total"),
)


def tagged_totals(parts: dict[str, DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """One aggregate over several amount lists: a total per list, 0 for an empty list.

    The lists are tagged and stacked, then summed with one conditional sum per
    tag, so one partial-and-final aggregate replaces a join of one-row results.
    Without keys the result is exactly one row, even for empty inputs.
    """
    stacked = None
    for tag, df in parts.items():
        piece = df.select(*keys, F.lit(tag).alias("_part"), F.col("amount"))
        stacked = piece if stacked is None else stacked.unionByName(piece)
    sums = [total(F.when(F.col("_part") == tag, F.col("amount"))).alias(tag) for tag in parts]
    return stacked.groupBy(*keys).agg(*sums)


def cohort_totals(accessioned: DataFrame, ordered: DataFrame) -> DataFrame:
    """accessioned_total and ordered_total: every cohort row counts, nulls skipped."""
    return tagged_totals({"accessioned_total": accessioned, "ordered_total": ordered})


def deduction_totals(matched: DataFrame, cancelled: DataFrame, duplicates: DataFrame) -> DataFrame:
    """matched_total, cancelled_total and duplicate_total over the three distinct lists."""
    return tagged_totals({"matched_total": matched, "cancelled_total": cancelled, "duplicate_total": duplicates})


def revenue_summary(
    accessioned: DataFrame,
    ordered: DataFrame,
    matched: DataFrame,
    cancelled: DataFrame,
    duplicates: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The adjusted revenue summary, one row (per key).

    deductions = matched + cancelled + duplicate; adjusted = ordered - deductions.
    Deductions overlap on purpose (a line can be taken off up to three times),
    so the adjusted total can be negative. Returning patients are not deducted.
    """
    sums = tagged_totals(
        {
            "accessioned_total": accessioned,
            "ordered_total": ordered,
            "matched_total": matched,
            "cancelled_total": cancelled,
            "duplicate_total": duplicates,
        },
        keys,
    )
    return with_adjusted_total(sums, keys)


def with_adjusted_total(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The summary columns from the five totals."""
    deductions = (F.col("matched_total") + F.col("cancelled_total") + F.col("duplicate_total")).cast(TOTAL_TYPE)
    return sums.withColumn("deductions", deductions).withColumn(
        "adjusted_ordered_total", (F.col("ordered_total") - F.col("deductions")).cast(TOTAL_TYPE)
    ).select(*keys, *SUMMARY_COLUMNS)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The six printed totals as (line_no, label, amount, amount_text) rows."""
    lines = F.array(
        *[
            F.struct(F.lit(n).cast("int").alias("line_no"), F.lit(label).alias("label"), F.col(col).alias("amount"))
            for n, label, col in SUMMARY_LINES
        ]
    )
    return (
        summary.select(F.explode(lines).alias("line"))
        .select("line.line_no", "line.label", "line.amount")
        .withColumn("amount_text", rupees_text(F.col("amount")))
    )
