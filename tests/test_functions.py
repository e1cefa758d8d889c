"""Column expressions on small values, including awkward ones."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labrev.config import BUSINESS_LABELS
from labrev.functions.dates import format_report_date, layout_pattern, parse_timestamp
from labrev.functions.money import parse_amount, rupees_text
from labrev.functions.text import clean_label, null_missing_tokens, strip_whitespace, title_case
from labrev.operators.labels import clean_status


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def column(df, expr):
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_missing_tokens_are_exact(spark):
    df = one_col(spark, ["NA", " NA", "na", "N/A", "", "#N/A", "null", "None", "x", None, "nan", "NaN "])
    assert column(df, null_missing_tokens(F.col("v"))) == [None, " NA", "na", None, None, None, None, None, "x", None, None, "NaN "]


def test_strip_removes_every_kind_of_white_space(spark):
    df = one_col(spark, ["\tOrdered ", "  on-hold  ", " Accessioned\n", "On Hold", None])
    assert column(df, strip_whitespace(F.col("v"))) == ["Ordered", "on-hold", "Accessioned", "On Hold", None]


@pytest.mark.parametrize(
    "raw, clean",
    [
        (" on-hold ", "On-Hold"),
        ("PROBLEM CASE", "Problem Case"),
        ("\tOrdered ", "Ordered"),
        ("On Hold", "On Hold"),
        ("ACCESSIONED", "Accessioned"),
        ("collected", "Collected"),
        ("o'neil 1st-abc", "O'Neil 1St-Abc"),
        ("Service FOC", "Service Foc"),
    ],
)
def test_clean_status_title_cases_letter_runs(spark, raw, clean):
    assert column(one_col(spark, [raw]), clean_status(F.col("v"))) == [clean]


def test_clean_status_keeps_null(spark):
    assert column(one_col(spark, [None]), clean_status(F.col("v"))) == [None]


def test_python_clean_label_agrees_with_spark(spark):
    labels = list(BUSINESS_LABELS) + [" on-hold ", "x-RAY o'k"]
    assert column(one_col(spark, labels), title_case(strip_whitespace(F.col("v")))) == [clean_label(x) for x in labels]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03-12-2025 10:30", datetime(2025, 12, 3, 10, 30)),
        ("3-2-2025 7:05", datetime(2025, 2, 3, 7, 5)),
        ("25/12/2024 15:07:09", datetime(2024, 12, 25, 15, 7, 9)),
        ("2025-10-29 15:32:00", datetime(2025, 10, 29, 15, 32)),
        ("2025-10-29", datetime(2025, 10, 29)),
        ("05-01-2025", datetime(2025, 1, 5)),
        ("09-12-2025 23:59:59", datetime(2025, 12, 9, 23, 59, 59)),
        ("29-02-2024", datetime(2024, 2, 29)),
        ("31-02-2025 10:00", None),
        ("29-02-2025", None),
        ("12/31/2025 10:00", None),
        ("00-00-0000", None),
        ("unknown", None),
        ("TBD", None),
        ("03-12-2025  10:30", None),
        ("03-12-2025 24:00", None),
        ("03-12-2025 10:60", None),
        ("03-12-2025 10:30:60", None),
        ("03/12-2025", None),
        ("2025-1-5", None),
        (" 03-12-2025", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    df = one_col(spark, [text])
    assert column(df, parse_timestamp(F.col("v"))) == [expected]
    assert dict(df.select(parse_timestamp(F.col("v")).alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_dates_follow_the_layouts_in_their_order(spark):
    df = one_col(spark, ["12/31/2025 9:05", "31/12/2025", "01/02/2025", "2025.12.31", "31-12-2025"])
    found = column(df, parse_timestamp(F.col("v"), ["M/d/yyyy", "d/M/yyyy", "yyyy.MM.dd"]))
    end = datetime(2025, 12, 31)
    # A text that fits the first layout is read by it, even if that is no date.
    assert found == [end.replace(hour=9, minute=5), None, datetime(2025, 1, 2), end, None]


@pytest.mark.parametrize("layout", ["d-M", "d-M-yy", "d-d-yyyy", "ddd-MM-yyyy", ""])
def test_layouts_without_a_whole_date_are_refused(layout):
    with pytest.raises(ValueError, match="a date layout needs"):
        layout_pattern([layout])


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12500", Decimal("12500.00")),
        ("12,500", Decimal("12500.00")),
        ("11250.50", Decimal("11250.50")),
        ("12500.00", Decimal("12500.00")),
        (" 1200", Decimal("1200.00")),
        ("-500", Decimal("-500.00")),
        ("0", Decimal("0.00")),
        ("1,00,000", Decimal("100000.00")),
        ("TBD", None),
        ("1e5", None),
        ("12.5.0", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    df = one_col(spark, [text])
    assert column(df, parse_amount(F.col("v"))) == [expected]


def test_rupees_text(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("0"),), (Decimal("-980"),)], "v decimal(28,2)")
    assert column(df, rupees_text(F.col("v"))) == ["₹1,234,567.50", "₹0.00", "₹-980.00"]


def test_report_date_text(spark):
    df = spark.createDataFrame([(datetime(2025, 12, 3, 10, 30),), (None,)], "v timestamp_ntz")
    assert column(df, format_report_date(F.col("v"))) == ["03-Dec-2025", None]
