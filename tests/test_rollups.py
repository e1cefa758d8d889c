"""Per-month and per-territory summaries agree with the single-period report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from labrev.operators import diagnostics
from labrev.operators.totals import SUMMARY_COLUMNS
from labrev.plans import jobs
from tests import builders
from tests.conftest import data_dir


def test_december_row_equals_the_report_summary(spark):
    folder = data_dir("sf0.001")
    monthly = jobs.monthly_adjusted_revenue(spark, folder).where(F.col("report_month") == date(2025, 12, 1))
    assert [tuple(r)[1:] for r in monthly.collect()] == [tuple(r) for r in jobs.adjusted_revenue_summary(spark, folder).collect()]


def test_territory_lines_add_up_to_cohort_totals(spark):
    folder = data_dir("odd")
    by_territory = jobs.cohort_revenue_by_territory(spark, folder).groupBy("cohort").agg(F.sum("amount_total").alias("t"))
    sums = {r.cohort: r.t for r in by_territory.collect()}
    totals = jobs.cohort_totals(spark, folder).collect()[0]
    assert sums.get("Accessioned", 0) == totals.accessioned_total
    assert sums.get("Ordered", 0) == totals.ordered_total
    territory = jobs.territory_adjusted_revenue(spark, folder).agg(F.sum("ordered_total")).collect()[0][0]
    assert territory == totals.ordered_total


def test_every_territory_column_adds_up_to_the_summary(spark):
    folder = data_dir("sf0.01")
    territories = jobs.territory_adjusted_revenue(spark, folder)
    sums = territories.agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS]).collect()[0]
    summary = jobs.adjusted_revenue_summary(spark, folder).collect()[0]
    assert summary.matched_total > 0
    assert sums.asDict() == summary.asDict()


def test_approximate_patients_within_bounds(spark):
    folder = data_dir("sf0.01")
    approx = jobs.approx_patients_by_territory(spark, folder)
    exact = jobs.tagged_cohorts(spark, folder).groupBy("cohort", "asm", "region").agg(
        F.count_distinct("patient_name").alias("exact")
    )
    rows = approx.join(exact, [approx.cohort.eqNullSafe(exact.cohort), approx.asm.eqNullSafe(exact.asm),
                               approx.region.eqNullSafe(exact.region)]).select("approx_patients", "exact").collect()
    assert rows
    close = [abs(r.approx_patients - r.exact) <= max(0.10 * r.exact, 2) for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r.approx_patients - r.exact) <= max(0.25 * r.exact, 3) for r in rows)


def test_turnaround_quantiles_against_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {r.lab_site: r for r in jobs.accession_turnaround_by_site(spark, folder).collect()}
    hours: dict = {}
    for r in jobs.cohort_accessioned(spark, folder).drop("asm", "region").distinct().select("lab_site", "order_ts", "accession_ts").collect():
        hours.setdefault(r.lab_site, [])
        if r.accession_ts is not None:
            hours[r.lab_site].append((r.accession_ts - r.order_ts).total_seconds() / 3600.0)
    assert set(got) == set(hours)
    for site, values in hours.items():
        values.sort()
        row = got[site]
        assert row.timed_lines == len(values)
        assert row.negative_lines == sum(v < 0 for v in values)
        if values:
            for q, est in ((0.5, row.median_hours), (0.9, row.p90_hours)):
                rank = sum(v <= est for v in values)
                assert abs(rank - q * len(values)) <= max(1, 0.01 * len(values)) + 1


def test_turnaround_counts_a_line_with_two_territories_once(spark):
    ordered = datetime(2025, 12, 3, 10)
    rows = [
        ("LX1", "Lab A", "Manager 1", "North", ordered, datetime(2025, 12, 3, 12)),
        ("LX1", "Lab A", "Manager 2", "South", ordered, datetime(2025, 12, 3, 12)),
        ("LX2", "Lab A", None, None, ordered, datetime(2025, 12, 3, 9)),
        ("LX3", "Lab A", "Manager 1", "North", ordered, None),
    ]
    lines = spark.createDataFrame(rows, "order_number string, lab_site string, asm string, region string, order_ts timestamp, accession_ts timestamp")
    found = diagnostics.accession_turnaround_by_site(lines).collect()
    assert [tuple(r) for r in found] == [("Lab A", 3, 2, 1, -1.0, 2.0, 0.5)]


def test_only_rows_that_may_repeat_are_compared_whole(spark):
    rows = [{"order_number": f"T{i}"} for i in range(3000)] + 2 * [{"order_number": "T7"}, {"order_number": "T8", "facility": None}]
    dump = builders.dump(spark, rows)
    likely = diagnostics.likely_repeated(dump, diagnostics.DUMP_COLUMNS)
    assert likely.columns == dump.columns and 5 <= likely.count() < 50
    found = diagnostics.duplicate_dump_rows(dump).collect()
    assert {(r.order_number, r.facility, r.copies) for r in found} == {("T7", "City Hospital", 3), ("T8", None, 2)}
