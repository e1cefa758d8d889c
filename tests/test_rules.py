"""Business rules and report traps on single made-up order lines.

Config: December 2025, cutoff day 9, run date 15 December; international
spellings Egypt and EGPYT; one non-service facility, one bot, one FOC user.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from labrev.config import BusinessRules, ReportPeriod
from labrev.operators import cohorts
from labrev.plans.pipeline import enrich
from labrev.sources.dump import DumpSchemaError, ingest_order_dump
from tests import builders

PERIOD = ReportPeriod(2025, 12, 9, date(2025, 12, 15))


@pytest.fixture(scope="module")
def rules(spark):
    return BusinessRules.from_table(builders.rule_lists(spark))


def enriched(spark, rules, rows, creator=None, physician=None):
    return enrich(
        ingest_order_dump(builders.dump(spark, rows)),
        builders.creator_lookup(spark, creator),
        builders.physician_lookup(spark, physician),
        rules,
    )


def labels(spark, rules, change):
    row = enriched(spark, rules, [change]).select("business", "payment_type").collect()
    assert len(row) == 1
    return tuple(row[0])


@pytest.mark.parametrize(
    "change, expected",
    [
        ({}, ("Service", "B2B")),
        ({"country": "EGPYT", "payment_status": "FOC"}, ("International", "FOC")),
        ({"country": "egypt"}, ("Service", "B2B")),
        ({"country": "Egypt "}, ("Service", "B2B")),
        ({"facility": "Partner Institute"}, ("Non-Service", "B2B")),
        ({"created_by": "bot@example.com"}, ("Non-Service", "B2B")),
        ({"payment_status": "FOC", "created_by": "foc@example.com"}, ("Non-Service", "FOC")),
        ({"payment_status": "FOC", "created_by": None}, ("Service FOC", "FOC")),
        ({"payment_status": "FOC", "created_by": "NA"}, ("Service FOC", "FOC")),
        ({"sample_category": "Non-Service"}, ("Service", "B2B")),
        ({"sample_category": "Pharma SERVICE"}, ("Service", "B2B")),
        ({"sample_category": None}, ("Non-Service", "B2B")),
        ({"sample_category": "Research"}, ("Non-Service", "B2B")),
        ({"order_type": "Retail"}, ("Service", "B2C")),
        ({"order_type": "FOC"}, ("Service", "FOC")),
        ({"order_type": "Research MOU", "payment_status": "FOC"}, ("Service FOC", "Other")),
        ({"order_type": "research"}, ("Service", "")),
        ({"order_type": "MOU "}, ("Service", "")),
        ({"order_type": None}, ("Service", "")),
    ],
)
def test_classification(spark, rules, change, expected):
    assert labels(spark, rules, change) == expected


def cohort_of(spark, rules, change, period=PERIOD):
    df = cohorts.cleaned_orders(enriched(spark, rules, [change]), period)
    rows = cohorts.tag_cohorts(df, period).select("cohort").collect()
    return df.count(), [r[0] for r in rows]


@pytest.mark.parametrize(
    "change, in_cleaned, cohort",
    [
        ({}, 1, ["Ordered"]),
        ({"order_type": "FOC"}, 0, []),
        ({"order_type": "Research MOU", "payment_status": "FOC"}, 0, []),
        ({"order_type": "research"}, 0, []),
        ({"accession_status": " on-hold "}, 1, ["On-Hold"]),
        ({"accession_status": "On Hold"}, 1, []),
        ({"accession_status": "\tOrdered "}, 1, ["Ordered"]),
        ({"accession_status": "COLLECTED"}, 1, ["Ordered"]),
        ({"accession_status": "problem case"}, 1, ["Problem Case"]),
        ({"accession_status": " ACCESSIONED "}, 1, ["Accessioned"]),
        ({"accession_status": None}, 1, []),
        ({"order_created_date": "09-12-2025 23:59:59"}, 1, ["Ordered"]),
        ({"order_created_date": "10-12-2025 00:00"}, 0, []),
        ({"order_created_date": "31-02-2025 10:00"}, 0, []),
        ({"order_created_date": "30-11-2025 23:59:59"}, 1, []),
        ({"order_created_date": "01-12-2025"}, 1, ["Ordered"]),
        ({"order_created_date": "unknown"}, 0, []),
    ],
)
def test_cleaned_and_cohorts(spark, rules, change, in_cleaned, cohort):
    assert cohort_of(spark, rules, change) == (in_cleaned, cohort)


def test_ordered_stops_at_end_of_day_before_run_date(spark, rules):
    early_run = ReportPeriod(2025, 12, 9, date(2025, 12, 3))
    assert cohort_of(spark, rules, {}, early_run) == (1, [])
    assert cohort_of(spark, rules, {"order_created_date": "02-12-2025 23:59:59"}, early_run) == (1, ["Ordered"])


def test_accession_date_falls_back_to_order_time(spark, rules):
    df = cohorts.cleaned_orders(enriched(spark, rules, [{"accession_status": "Accessioned"}]), PERIOD)
    row = cohorts.cohort_accessioned(df, PERIOD).select(F.date_format("final_date", "dd-MMM-yyyy")).collect()
    assert [r[0] for r in row] == ["03-Dec-2025"]


def test_exact_copies_merge_in_cleaned_only(spark, rules):
    df = enriched(spark, rules, [{}, {}])
    assert df.count() == 2
    assert cohorts.cleaned_orders(df, PERIOD).count() == 1


def test_first_creator_row_wins_even_with_null_manager(spark, rules):
    creator = [(1, "rep@example.com", None, "West", "x"), (2, "rep@example.com", "Manager Z", "South", "x")]
    row = enriched(spark, rules, [{}], creator=creator).select("asm", "region").collect()
    assert [tuple(r) for r in row] == [("Field B", "West")]


def test_physician_listed_twice_multiplies_rows(spark, rules):
    physician = [("Dr. Test", "Field B", "East", None, None), ("Dr. Test", "Field C", "East", None, None)]
    df = enriched(spark, rules, [{}], creator=[], physician=physician)
    assert sorted(r[0] for r in df.select("asm").collect()) == ["Field B", "Field C"]
    assert cohorts.cohort_ordered(cohorts.cleaned_orders(df, PERIOD), PERIOD).count() == 2


def test_identical_physician_rows_merge_in_cleaned(spark, rules):
    physician = [("Dr. Test", "Field B", "East", None, None)] * 2
    df = enriched(spark, rules, [{}], creator=[], physician=physician)
    assert df.count() == 2 and cohorts.cleaned_orders(df, PERIOD).count() == 1


def test_null_physician_matches_null_lookup_key(spark, rules):
    physician = [(None, "Field N", "North", None, None)]
    row = enriched(spark, rules, [{"physician_name": None}], creator=[], physician=physician).select("asm").collect()
    assert [r[0] for r in row] == ["Field N"]


def test_unmatched_lookups_leave_territory_null(spark, rules):
    row = enriched(spark, rules, [{"created_by": "nobody@example.com", "physician_name": "Dr. Unknown"}]).select("asm", "region").collect()
    assert [tuple(r) for r in row] == [(None, None)]


def test_required_columns_are_checked(spark):
    with pytest.raises(DumpSchemaError, match="lacks required columns: amount"):
        ingest_order_dump(builders.dump(spark, [{}]).drop("amount"))


def test_dump_with_its_own_territory_is_rejected(spark):
    with pytest.raises(DumpSchemaError, match="already has column"):
        ingest_order_dump(builders.dump(spark, [{}]).withColumn("ASM", F.lit("x")))


def test_extra_columns_pass_through(spark):
    df = ingest_order_dump(builders.dump(spark, [{}]).withColumn("courier", F.lit("NA")))
    assert df.columns[-1] == "courier" and df.collect()[0]["courier"] is None
