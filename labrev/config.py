"""Report configuration: the period, the business rule lists and fixed labels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values that count as a missing value in the raw dump, matched exactly
# (these are the default missing-value markers of common CSV readers).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# How the dump writes dates, for the session setting below; a time may follow.
DATE_LAYOUTS = ("d-M-yyyy", "d/M/yyyy", "yyyy-MM-dd")
DATE_LAYOUTS_SETTING = "spark.labrev.dateLayouts"

# The dump columns the report reads; any other column passes through.
REQUIRED_DUMP_COLUMNS = (
    "order_number", "patient_name", "physician_name", "facility", "country",
    "created_by", "payment_status", "sample_category", "order_type",
    "accession_status", "order_created_date", "accession_timestamp",
    "collection_timestamp", "test_ordered", "amount",
)

# Columns a dump must not bring along: the report derives them from lookups.
RESERVED_DUMP_COLUMNS = ("asm", "region")

# Business lines and payment types produced by the classifiers.
INTERNATIONAL = "International"
NON_SERVICE = "Non-Service"
SERVICE_FOC = "Service FOC"
SERVICE = "Service"
BUSINESS_LABELS = (INTERNATIONAL, NON_SERVICE, SERVICE_FOC, SERVICE)
BILLABLE_PAYMENT_TYPES = ("B2B", "B2C", "Other")

# Clean status labels that feed each cohort.
STATUS_ACCESSIONED = "Accessioned"
STATUS_ORDERED = ("Ordered", "Collected")
STATUS_PROBLEM_CASE = "Problem Case"
STATUS_ON_HOLD = "On-Hold"
COHORT_STATUSES = (STATUS_ACCESSIONED, *STATUS_ORDERED, STATUS_PROBLEM_CASE, STATUS_ON_HOLD)

# Cohort names, in report order.
COHORT_NAMES = ("Accessioned", "Ordered", "Problem Case", "On-Hold")

# rule_lists.list_name values.
LIST_INTL_COUNTRY = "intl_country"
LIST_NON_SERVICE_FACILITY = "non_service_facility"
LIST_BOT_ACCOUNT = "bot_account"
LIST_FOC_USER = "foc_user"


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


@dataclass(frozen=True)
class ReportPeriod:
    """One month-to-date report: the month, the cutoff day and the run date.

    The cutoff is 23:59:59 on ``cutoff_day`` of the month. The Ordered cohort
    also stops at the end of the day before ``as_of`` (the run date), which is
    an explicit parameter so that reruns give the same answer.
    """

    year: int = 2025
    month: int = 12
    cutoff_day: int = 9
    as_of: date = date(2025, 12, 15)

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1..12, got {self.month}")
        # Raises for a day the month does not have.
        date(self.year, self.month, self.cutoff_day)

    @property
    def month_start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    @property
    def cutoff(self) -> datetime:
        return datetime(self.year, self.month, self.cutoff_day, 23, 59, 59)

    @property
    def yesterday_end(self) -> datetime:
        day = self.as_of - timedelta(days=1)
        return datetime(day.year, day.month, day.day, 23, 59, 59)

    @property
    def next_month_start(self) -> datetime:
        if self.month == 12:
            return datetime(self.year + 1, 1, 1)
        return datetime(self.year, self.month + 1, 1)

    @property
    def last_month_to_date(self) -> tuple[datetime, datetime]:
        """From the start of the month before to the end of its cutoff day, or of its last day if it is shorter."""
        last_day = self.month_start - timedelta(days=1)
        end = last_day.replace(day=min(self.cutoff_day, last_day.day), hour=23, minute=59, second=59)
        return last_day.replace(day=1), end

    def in_period(self, ts: Column) -> Column:
        """Month start <= ts <= cutoff, both bounds inclusive."""
        return (ts >= ntz(self.month_start)) & (ts <= ntz(self.cutoff))

    def in_month(self, ts: Column) -> Column:
        return (ts >= ntz(self.month_start)) & (ts < ntz(self.next_month_start))


@dataclass(frozen=True)
class BusinessRules:
    """The literal lists behind the business-line rules: a (list_name, list_value) table of any size."""

    values: DataFrame

    @classmethod
    def from_table(cls, rule_lists: DataFrame) -> "BusinessRules":
        return cls(rule_lists.select("list_name", "list_value"))

    def mark(self, df: DataFrame, column: str, lists: dict[str, str]) -> DataFrame:
        """Add a true-or-false column for each ``{new column: list_name}``: is the value in that list?

        Values match exactly, case and spelling included; a null value is in no list.
        The null-safe comparison gives the join a shuffle of its own where the list
        is too long to broadcast, so that Spark can split a frequent value.
        """
        listed = (
            self.values.where(F.col("list_name").isin(*lists.values()) & F.col("list_value").isNotNull())
            .groupBy(F.col("list_value").alias("_listed_value"))
            .agg(*(F.max(F.col("list_name") == name).alias(flag) for flag, name in lists.items()))
        )
        joined = df.join(listed, F.col(column).eqNullSafe(F.col("_listed_value")), "left").drop("_listed_value")
        return joined.withColumns({flag: F.coalesce(flag, F.lit(False)) for flag in lists})
