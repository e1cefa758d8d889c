"""What sales and accounts follow up: open orders, late samples, referrals, unpaid tests and discounts.

Views by physician or facility take each line of the dump once, whatever the
lookups hold; views by manager take the cleaned orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.config import STATUS_ACCESSIONED, STATUS_ON_HOLD, STATUS_ORDERED, STATUS_PROBLEM_CASE, ReportPeriod, ntz
from labrev.functions.money import TOTAL_TYPE, total
from labrev.operators.cohorts import final_date

OPEN_STATUSES = (*STATUS_ORDERED, STATUS_PROBLEM_CASE, STATUS_ON_HOLD)
OPEN_COLUMNS = (
    "asm", "region", "status_clean", "carried_over", "order_day", "days_open", "order_number", "patient_name",
    "physician_name", "facility", "test_ordered", "amount",
)
#: Payment statuses of lines that still have to be paid, and statuses of finished tests.
UNPAID, FINISHED = ("Pending", "Partially Paid"), (STATUS_ACCESSIONED, "Reported")


def open_orders(cleaned: DataFrame, period: ReportPeriod) -> DataFrame:
    """Billable orders of every month that still wait, with the days since they were placed."""
    order_day = F.to_date("order_ts")
    opened = cleaned.where(F.col("status_clean").isin(*OPEN_STATUSES)).withColumns(
        {
            "carried_over": F.col("order_ts") < ntz(period.month_start),
            "order_day": order_day,
            "days_open": F.datediff(F.lit(period.as_of), order_day),
        }
    )
    return opened.select(*OPEN_COLUMNS)


def accession_month_carryover(cleaned: DataFrame) -> DataFrame:
    """Accessioned lines and revenue by the months of order and of accession."""
    month = lambda ts: F.trunc(ts, "month")
    return (
        cleaned.where(F.col("status_clean") == STATUS_ACCESSIONED)
        .groupBy(month("order_ts").alias("order_month"), month(final_date()).alias("accession_month"))
        .agg(F.count("*").alias("line_count"), total(F.col("amount")).alias("amount_total"))
    )


def physician_referral_change(lines: DataFrame, period: ReportPeriod) -> DataFrame:
    """Lines and revenue per physician, this month to date and on the same days of last month."""
    ts, amount = F.col("order_ts"), F.col("amount")
    start, end = period.last_month_to_date
    spans = {"current": period.in_period(ts), "previous": (ts >= ntz(start)) & (ts <= ntz(end))}
    counted = lines.where(spans["current"] | spans["previous"]).groupBy("physician_name").agg(
        *(F.count_if(span).alias(f"{name}_lines") for name, span in spans.items()),
        *(total(F.when(span, amount)).alias(f"{name}_amount") for name, span in spans.items()),
    )
    return counted.withColumn("amount_change", (F.col("current_amount") - F.col("previous_amount")).cast(TOTAL_TYPE))


def unpaid_revenue_aging(lines: DataFrame, as_of: date) -> DataFrame:
    """Amounts that each facility still owes for finished tests, by days since accession."""
    age, amount = F.datediff(F.lit(as_of), F.to_date(final_date())), F.col("amount")
    due = {"due_to_30": age <= 30, "due_31_60": age.between(31, 60), "due_61_90": age.between(61, 90), "due_over_90": age > 90}
    unpaid = lines.where(F.col("status_clean").isin(*FINISHED) & F.col("payment_status").isin(*UNPAID))
    return unpaid.groupBy("facility").agg(
        F.count("*").alias("line_count"),
        *(total(F.when(aged, amount)).alias(name) for name, aged in due.items()),
        total(amount).alias("due_total"),
    )


def discounts_by_facility(lines: DataFrame) -> DataFrame:
    """What each facility's tests were billed at and what they usually cost.

    The usual price of a test is its most frequent amount, the highest of equally
    frequent ones. Lines are first counted by facility, test and amount, so a common
    test adds few rows to the join.
    """
    priced = lines.where(F.col("test_ordered").isNotNull() & (F.col("amount") > 0))
    counts = priced.groupBy("facility", "test_ordered", "amount").agg(F.count("*").alias("n"))
    frequency = counts.groupBy("test_ordered", "amount").agg(F.sum("n").alias("n"))
    usual = frequency.groupBy("test_ordered").agg(F.max(F.struct("n", "amount"))["amount"].alias("usual"))
    billed, usually = total(F.col("amount") * F.col("n")), total(F.col("usual") * F.col("n"))
    return (
        counts.join(usual, "test_ordered")
        .groupBy("facility")
        .agg(F.sum("n").alias("line_count"), billed.alias("billed_total"), usually.alias("usual_total"))
        .withColumn("discount_total", (F.col("usual_total") - F.col("billed_total")).cast(TOTAL_TYPE))
    )
