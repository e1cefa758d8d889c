"""Small input tables built by the tests themselves (all names and values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_COLUMNS = (
    "order_number", "patient_name", "physician_name", "facility", "country", "created_by",
    "payment_status", "sample_category", "order_type", "accession_status", "order_created_date",
    "accession_timestamp", "collection_timestamp", "test_ordered", "amount", "barcode", "sample_type",
    "patient_age", "patient_gender", "lab_site", "referral_code", "clinical_notes",
)

# An ordinary order line: classified Service and B2B, and in the Ordered cohort.
BASE_ROW = {
    "order_number": "T0001",
    "patient_name": "Test Patient",
    "physician_name": "Dr. Test",
    "facility": "City Hospital",
    "country": "India",
    "created_by": "rep@example.com",
    "payment_status": "Paid",
    "sample_category": "Service",
    "order_type": "MOU",
    "accession_status": "Ordered",
    "order_created_date": "03-12-2025 10:30",
    "accession_timestamp": None,
    "collection_timestamp": "03-12-2025 11:00",
    "test_ordered": "Panel 1",
    "amount": "1000",
    "barcode": "BC1",
    "sample_type": "Blood",
    "patient_age": "54",
    "patient_gender": "F",
    "lab_site": "Main Lab",
    "referral_code": None,
    "clinical_notes": "made-up note",
}

RULES = [
    ("intl_country", "Egypt"),
    ("intl_country", "EGPYT"),
    ("non_service_facility", "Partner Institute"),
    ("bot_account", "bot@example.com"),
    ("foc_user", "foc@example.com"),
]


def dump(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in DUMP_COLUMNS)
    return spark.createDataFrame([tuple({**BASE_ROW, **r}.get(c) for c in DUMP_COLUMNS) for r in rows], schema)


def rule_lists(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame([(n, v, None) for n, v in rules], "list_name string, list_value string, note string")


def creator_lookup(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else [(1, "rep@example.com", "Manager A", "West", "Sales")]
    return spark.createDataFrame(rows, "row_ord bigint, email_id string, asm_name string, region string, designation string")


def physician_lookup(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows if rows is not None else [("Dr. Test", "Field B", "East", "Oncology", "Pune")]
    return spark.createDataFrame(rows, "doctor_name string, asm string, region string, speciality string, city string")


def cancelled(spark: SparkSession, names=()) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, n, None, "request", "staff@example.com") for i, n in enumerate(names)],
        "cancel_id bigint, patient_name string, requested_at timestamp_ntz, reason string, requested_by string",
    )
