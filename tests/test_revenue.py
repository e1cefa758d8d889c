"""The adjusted revenue arithmetic on a worked example and on empty input, and the returning-patient gaps."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from labrev.operators import audits, totals

COLUMNS = "order_number string, patient_name string, test_ordered string, amount decimal(18,2)"


def cohort(spark, rows):
    return spark.createDataFrame([(f"O{i}", p, t, Decimal(a)) for i, (p, t, a) in enumerate(rows)], COLUMNS)


def test_worked_example(spark):
    accessioned = cohort(spark, [("A", "Panel 1", 100)])
    ordered = cohort(
        spark,
        [
            ("A", "Panel 2", 200),
            ("A", "Panel 3", 50),
            ("B", "Panel 1", 300),
            ("B", "Panel 1", 300),
            ("C", "Panel 1", 400),
            ("D", "Panel 1", 1000),
            (None, "Panel 1", 10),
            (None, "Panel 2", 20),
        ],
    )
    cancelled = spark.createDataFrame([("C",), ("C",), ("c ",)], "patient_name string")
    matched = audits.matched_patient_lines(accessioned, ordered)
    duplicates = audits.duplicate_patients(ordered)
    cancelled_lines = audits.cancelled_in_ordered(ordered, cancelled)
    summary = totals.revenue_summary(accessioned, ordered, matched, cancelled_lines, duplicates).collect()[0]
    assert summary.accessioned_total == Decimal("100.00")
    assert summary.ordered_total == Decimal("2280.00")
    assert summary.matched_total == Decimal("350.00")
    assert summary.cancelled_total == Decimal("400.00")
    assert summary.duplicate_total == Decimal("550.00")
    assert summary.deductions == Decimal("1300.00")
    assert summary.adjusted_ordered_total == Decimal("980.00")
    assert sorted(r[0] for r in audits.common_patients(accessioned, ordered).collect()) == ["A"]


def test_empty_inputs_total_zero(spark):
    empty = cohort(spark, []).where(F.lit(False))
    names = spark.createDataFrame([], "patient_name string")
    summary = totals.revenue_summary(
        empty, empty, audits.matched_patient_lines(empty, empty), audits.cancelled_in_ordered(empty, names),
        audits.duplicate_patients(empty),
    ).collect()
    assert len(summary) == 1 and all(v == Decimal("0.00") for v in summary[0])
    lines = totals.summary_lines(
        totals.revenue_summary(empty, empty, empty.select("patient_name", "test_ordered", "amount"),
                               empty.select("patient_name", "amount"), empty.select("patient_name", "test_ordered", "amount"))
    ).collect()
    assert [(r.line_no, r.amount_text) for r in lines] == [(i, "₹0.00") for i in range(1, 7)]


def test_negative_adjusted_total(spark):
    accessioned = cohort(spark, [("A", "Panel 1", 500)])
    ordered = cohort(spark, [("A", "Panel 2", 100), ("A", "Panel 2", 100)])
    summary = totals.revenue_summary(
        accessioned, ordered, audits.matched_patient_lines(accessioned, ordered),
        audits.cancelled_in_ordered(ordered, spark.createDataFrame([("A",)], "patient_name string")),
        audits.duplicate_patients(ordered),
    ).collect()[0]
    # matched 600 (both distinct lines), cancelled 100 (one distinct pair), duplicates 100
    assert summary.adjusted_ordered_total == Decimal("-600.00")
    assert summary.adjusted_ordered_total + summary.deductions == summary.ordered_total


def test_null_names_match_in_returning_patient_check(spark):
    this_month = cohort(spark, [(None, "Panel 1", 10), ("E", "Panel 1", 20)])
    previous = cohort(spark, [(None, "Panel 9", 5), ("E", "Panel 2", 30), ("E", "Panel 3", 30), ("F", "Panel 1", 1)])
    got = sorted(audits.repeat_patients(this_month, previous).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in got] == [(None, Decimal("5.00")), ("E", Decimal("30.00"))]


def test_return_intervals_against_brute_force(spark):
    # Made-up lines: a name with many earlier lines, a null name, a midnight boundary, another test,
    # a patient seen only earlier and one seen only this month.
    lines = [("Hot", "A", datetime(2025, 11, 1) + timedelta(hours=h)) for h in range(500)]
    lines += [(None, "A", datetime(2025, 10, 5, 9)), ("Edge", None, datetime(2025, 11, 30, 23, 59)),
              ("Gone", "A", datetime(2025, 9, 1)), ("Edge", None, datetime(2024, 12, 31)),
              ("Hot", "A", datetime(2025, 12, 3, 8)), ("Hot", "A", datetime(2025, 12, 2, 18)), ("Hot", "B", datetime(2025, 12, 2)),
              (None, "A", datetime(2025, 12, 4)), ("Edge", None, datetime(2025, 12, 1, 0, 0)), ("New", "A", datetime(2025, 12, 6))]
    start = datetime(2025, 12, 1)
    table = spark.createDataFrame(lines, "patient_name string, test_ordered string, order_ts timestamp_ntz")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audits.return_intervals(table, start).collect()}

    before, now = defaultdict(list), defaultdict(list)
    for name, test, ts in lines:
        (before if ts < start else now)[name, test].append(ts)
    expected = {
        k: (len(before[k]), max(before[k]), len(now[k]), min(now[k]), (min(now[k]).date() - max(before[k]).date()).days)
        for k in set(before) & set(now)
    }
    assert got == expected
    assert got["Edge", None][-1] == 1 and got["Hot", "A"][0] == 500 and ("Hot", "B") not in got
