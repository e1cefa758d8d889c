"""Follow-up lists on small made-up tables with their expected rows written out."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from labrev.config import BusinessRules, ReportPeriod
from labrev.operators import cohorts, followup, names
from labrev.operators.territory import creator_territory_map, join_each_territory, physician_territory_map
from labrev.plans.pipeline import enrich
from labrev.sources.dump import ingest_order_dump
from labrev.sources.sinks import read_by_manager, write_by_manager
from tests import builders
from tests.conftest import rows_of

LINE = "patient_name string, amount decimal(18,2)"


def lines(spark, *rows):
    return spark.createDataFrame([(name, None if amount is None else Decimal(amount)) for name, amount in rows], LINE)


def money(value):
    return Decimal(value).quantize(Decimal("0.01"))


def test_each_ordered_line_has_one_mix_of_deductions(spark):
    accessioned = lines(spark, ("Both", 5), (None, 9))
    ordered = lines(spark, ("Both", 10), ("Both", 1), ("Twice", 2), ("Twice", None), ("Gone", 4), ("Alone", 8), ("alone", 16), (None, 32), (None, 64))
    found = names.deduction_overlap(names.name_totals(accessioned, ordered, builders.cancelled(spark, ["Gone", "Gone", "Both"])))
    assert {tuple(r) for r in found.collect()} == {
        (True, True, True, 2, money(11)),
        (False, True, False, 2, money(2)),
        (False, False, True, 1, money(4)),
        (False, False, False, 4, money(120)),
    }


def test_spellings_that_escape_a_deduction(spark):
    accessioned = lines(spark, ("Asha  Rao", 1), ("Same", 1), (None, 1))
    ordered = lines(
        spark, ("asha rao", 10), ("Same", 5), ("SAME ", None), ("Dev Nair", 7), ("dev nair", 3), ("dev nair", 4), ("É", 1), ("e", 1), (None, 1)
    )
    cancelled = builders.cancelled(spark, ["ASHA\tRAO ", "dev nair"])
    found = {r[0]: tuple(r)[1:] for r in names.missed_name_matches(names.name_totals(accessioned, ordered, cancelled)).collect()}
    assert found == {
        "asha rao": (True, False, True, 1, money(10)),
        "Same": (False, True, False, 1, money(5)),
        "SAME ": (True, True, False, 1, money(0)),
        "Dev Nair": (False, True, True, 1, money(7)),
    }


def cleaned(spark, *rows):
    schema = "asm string, region string, status_clean string, order_ts timestamp_ntz, accession_ts timestamp_ntz, order_number string, patient_name string, physician_name string, facility string, test_ordered string, amount decimal(18,2)"
    return spark.createDataFrame([(asm, "R", status, ts, None, n, "P", "D", "F", "T", Decimal(1)) for asm, status, ts, n in rows], schema)


def test_open_orders_of_one_manager_are_read_alone(spark, tmp_path):
    table = cleaned(
        spark, ("A/B", "Ordered", datetime(2025, 12, 3, 23), "1"), ("A/B", "On-Hold", datetime(2025, 11, 30, 23, 59), "2"),
        (None, "Collected", datetime(2025, 12, 1), "3"), ("", "Problem Case", datetime(2024, 12, 15), "4"), ("none", "Ordered", datetime(2025, 12, 9), "5"),
        ("A/B", "On Hold", datetime(2025, 12, 3), "6"), ("A/B", "Accessioned", datetime(2025, 12, 3), "7"),
    )
    write_by_manager(followup.open_orders(table, ReportPeriod()), str(tmp_path / "open"))
    read = lambda **how: {(r.asm, r.order_number, r.carried_over, r.order_day, r.days_open) for r in read_by_manager(spark, str(tmp_path / "open"), **how).collect()}
    own = {("A/B", "1", False, date(2025, 12, 3), 12), ("A/B", "2", True, date(2025, 11, 30), 15)}
    nobody, blank, odd = (None, "3", False, date(2025, 12, 1), 14), ("", "4", True, date(2024, 12, 15), 365), ("none", "5", False, date(2025, 12, 9), 6)
    assert read(asm="A/B") == own and read(without_manager=True) == {nobody} and read(asm="") == {blank}
    assert read() == own | {nobody, blank, odd}
    part = read_by_manager(spark, str(tmp_path / "open"), asm="A/B")
    assert len(part.inputFiles()) == 1 or "PartitionFilters: [isnotnull(manager_part" in part._jdf.queryExecution().executedPlan().toString()


def test_lines_get_each_different_territory_once(spark):
    creator = builders.creator_lookup(spark, [(1, "m@x", "M", None, ""), (2, "r@x", None, "R", ""), (3, "both@x", "M", "R", ""), (4, None, None, None, "")])
    pairs = [("D", "F1", "East"), ("D", "F2", "East"), ("D", "F1", "East"), ("D", None, "West"), ("D", None, None), (None, "FN", None)]
    physician = builders.physician_lookup(spark, [(*p, None, None) for p in pairs])
    rows = [{"created_by": c, "physician_name": d} for c in ("m@x", "r@x", "both@x", "new@x", None) for d in ("D", "other", None)]
    dump = ingest_order_dump(builders.dump(spark, rows * 2))
    rules = BusinessRules.from_table(builders.rule_lists(spark))
    expected = enrich(dump, creator, physician, rules).select(*dump.columns, "asm", "region").distinct()
    found = join_each_territory(dump.distinct(), creator_territory_map(creator), physician_territory_map(physician))
    assert rows_of(found.select(expected.columns)) == rows_of(expected)
    assert found.where("created_by = 'both@x'").count() == 3 and found.where("created_by = 'm@x' AND physician_name = 'D'").count() == 3


def test_usual_prices_and_discounts(spark):
    rows = [("F", "T", 100), ("F", "T", 100), ("G", "T", 80), (None, "T", 120), ("G", "U", 10), ("G", "U", 30), ("F", "U", 0), ("F", None, 5)]
    table = spark.createDataFrame([(f, t, Decimal(a)) for f, t, a in rows], "facility string, test_ordered string, amount decimal(18,2)")
    found = {r[0]: tuple(map(int, r[1:])) for r in followup.discounts_by_facility(table).collect()}
    assert found == {"F": (2, 200, 200, 0), "G": (3, 120, 160, 40), None: (1, 120, 100, -20)}


def test_last_month_to_date_ends_with_a_shorter_month():
    span = ReportPeriod(2025, 3, 30, date(2025, 4, 2)).last_month_to_date
    assert span == (datetime(2025, 2, 1), datetime(2025, 2, 28, 23, 59, 59))


def test_open_orders_of_the_month_are_those_of_the_waiting_cohorts(spark):
    period = ReportPeriod()
    rows = [{"order_number": str(i), "accession_status": s, "order_created_date": f"0{1 + i % 9}-1{1 + i % 2}-2025"} for i, s in
            enumerate(["Ordered", "collected", "On-Hold", "problem case", "Accessioned", "On Hold", "Reported"] * 6)]
    enriched = enrich(
        ingest_order_dump(builders.dump(spark, rows)), builders.creator_lookup(spark), builders.physician_lookup(spark), BusinessRules.from_table(builders.rule_lists(spark))
    )
    table = cohorts.cleaned_orders(enriched, period)
    waiting = [cohorts.cohort_ordered, cohorts.cohort_problem_case, cohorts.cohort_on_hold]
    found = followup.open_orders(table, period)
    assert found.where(~F.col("carried_over")).count() == sum(c(table, period).count() for c in waiting) > 0


def test_deductions_of_people_who_share_a_name(spark):
    rows = [
        ("Two People", "T1", 10, " MALE", "40", "Ordered"),
        ("Two People", "T1", 10, "f", None, "Accessioned"),
        ("Two People", "T2", None, "x", "forty", "Accessioned"),
        ("Parent", "T1", 5, "F", " 70 y ", "Ordered"),
        ("Parent", "T1", 5, "F", "7Y", "Ordered"),
        ("Parent", "T2", 6, "F", "70", "Ordered"),
        ("Birthday", "T1", 5, "F", "30", "Ordered"),
        ("Birthday", "T1", 5, "Female", "31Y", "Ordered"),
        ("Unclear", "T1", 5, "Malefemale", "1000", "Ordered"),
        ("Unclear", "T1", 5, "M", "3 0", "Ordered"),
        ("Not Deducted", "T1", 5, "M", "30", "Accessioned"),
        ("Not Deducted", "T1", 5, "F", "60", "Accessioned"),
        (None, "T1", 5, "M", "30", "Ordered"),
        (None, "T1", 5, "F", "60", "Ordered"),
    ]
    schema = "patient_name string, test_ordered string, amount decimal(18,2), patient_gender string, patient_age string, cohort string"
    made = spark.createDataFrame([(*r[:2], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in rows], schema)
    assert {tuple(r) for r in names.namesake_deductions(made).collect()} == {
        ("Two People", True, False, money(10), money(0)),
        ("Parent", False, True, money(0), money(11)),
    }
