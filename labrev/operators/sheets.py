"""Report tables laid out for people: display dates and the nine report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labrev.functions.dates import format_report_date
from labrev.operators.labels import parse_order_dates

REPORT_COLUMNS = (
    "accession_status",
    "order_number",
    "patient_name",
    "physician_name",
    "facility",
    "asm",
    "test_ordered",
    "amount",
    "payment_type",
)


def sheet(cohort: DataFrame, date_column: str, date_name: str) -> DataFrame:
    """The rendered date, then the nine report columns; not de-duplicated again."""
    return cohort.select(format_report_date(F.col(date_column)).alias(date_name), *REPORT_COLUMNS)


def sheet_accessioned(accessioned: DataFrame) -> DataFrame:
    return sheet(accessioned, "final_date", "accession_date")


def sheet_ordered(ordered: DataFrame) -> DataFrame:
    return sheet(ordered, "order_ts", "order_date_v2")


def sheet_problem_case(problem_case: DataFrame) -> DataFrame:
    return sheet(problem_case, "order_ts", "order_date_v2")


def sheet_on_hold(on_hold: DataFrame) -> DataFrame:
    return sheet(on_hold, "order_ts", "order_date_v2")


#: The times of enriched rows and the sheet columns that show them.
RENDERED_TIMES = {"order_ts": "order_date_v2", "accession_ts": "accession_timestamp_v2", "collection_ts": "collection_timestamp_v2"}


def cleaned_sheet(enriched: DataFrame) -> DataFrame:
    """Every enriched row, unfiltered, with the three times rendered as report text."""
    cols = [
        format_report_date(F.col(c)).alias(RENDERED_TIMES[c]) if c in RENDERED_TIMES else F.col(f"`{c}`")
        for c in enriched.columns
    ]
    return enriched.select(*cols)


def enriched_from_sheet(sheet: DataFrame) -> DataFrame:
    """The enriched rows behind a stored Cleaned Sheet: its days are replaced by times read from the dump's texts."""
    return parse_order_dates(sheet.drop(*RENDERED_TIMES.values()))
