"""Writing the report: tables, optional tables, reruns and incomplete runs."""

from __future__ import annotations

import csv
import os
import tempfile
from decimal import Decimal

import pytest

from labrev.config import ReportPeriod
from labrev.plans.report import build_report, csv_report
from labrev.sources.dump import CSV_OPTIONS, DUMP_HEADERS, DumpSchemaError
from labrev.sources.sinks import ReportRun, latest_run, read_manifest, read_report_table
from tests import builders


def write_tables(spark, folder, rows, cancelled_names=()):
    tables = {
        "order_dump": builders.dump(spark, rows),
        "creator_lookup": builders.creator_lookup(spark),
        "physician_lookup": builders.physician_lookup(spark),
        "cancelled_patients": builders.cancelled(spark, cancelled_names),
        "rule_lists": builders.rule_lists(spark),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="labrev-report-test-")
    data, out = os.path.join(base, "data"), os.path.join(base, "report")
    os.makedirs(data)
    return data, out


def manifest_rows(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_report_tables_and_rerun(spark, folders):
    data, out = folders
    rows = [
        {},
        {"order_number": "T2", "accession_status": "Accessioned", "test_ordered": "Panel 2"},
        {"order_number": "T3", "accession_status": "problem case", "patient_name": "Other Patient"},
        {"order_number": "T4", "amount": "2,500"},
    ]
    write_tables(spark, data, rows, cancelled_names=["Test Patient"])
    first = manifest_rows(build_report(spark, data, out, ReportPeriod()))
    assert first == {
        "Raw Dump": 4, "Cleaned Sheet": 4, "Accessioned": 1, "Ordered": 2, "Problem Case": 1, "Cancelled": 2,
        "Audit Findings": first["Audit Findings"], "Summary": 6,
    }
    assert "On-Hold" not in first
    run_one = latest_run(spark, out)
    summary = {r.label: r.amount for r in read_report_table(spark, out, "Summary").collect()}
    assert summary["Ordered Total (original)"] == Decimal("3500.00")
    assert summary["Cancelled Patients"] == Decimal("3500.00")

    second = manifest_rows(build_report(spark, data, out, ReportPeriod()))
    assert second == first
    assert latest_run(spark, out) != run_one
    assert read_manifest(spark, out, run_one)["run_id"] == run_one


def test_empty_optional_tables_are_not_written(spark, folders):
    data, out = folders
    write_tables(spark, data, [{}])
    written = manifest_rows(build_report(spark, data, out, ReportPeriod()))
    assert set(written) == {"Raw Dump", "Cleaned Sheet", "Accessioned", "Ordered", "Audit Findings", "Summary"}
    assert written["Accessioned"] == 0
    with pytest.raises(KeyError):
        read_report_table(spark, out, "Problem Case")


def test_uncommitted_run_is_never_current(spark, folders):
    data, out = folders
    write_tables(spark, data, [{}])
    build_report(spark, data, out, ReportPeriod())
    committed = latest_run(spark, out)
    stopped = ReportRun(spark, out, run_id="99999999T999999999999-stopped")
    stopped.write("Summary", spark.range(3))
    assert latest_run(spark, out) == committed


def test_report_rejects_dump_with_territory(spark, folders):
    from pyspark.sql import functions as F

    from labrev.sources.dump import DumpSchemaError

    data, out = folders
    builders.dump(spark, [{}]).withColumn("region", F.lit("x")).write.parquet(os.path.join(data, "order_dump.parquet"))
    for name, df in {
        "creator_lookup": builders.creator_lookup(spark),
        "physician_lookup": builders.physician_lookup(spark),
        "cancelled_patients": builders.cancelled(spark),
        "rule_lists": builders.rule_lists(spark),
    }.items():
        df.write.parquet(os.path.join(data, f"{name}.parquet"))
    with pytest.raises(DumpSchemaError):
        build_report(spark, data, out, ReportPeriod())


def test_report_from_a_csv_export_with_line_breaks(spark, folders):
    data, out = folders
    notes = 'first line\nsecond, "quoted" line'
    rows = [
        {"clinical_notes": notes}, {"order_number": "T2", "accession_status": " on-hold\t", "amount": "1,250.50", "patient_name": "NA"},
        {"order_number": "T3", "accession_status": "Accessioned", "accession_timestamp": "05/12/2025 08:00"},
    ]
    write_tables(spark, data, rows)
    export = os.path.join(data, "export.csv")
    with open(export, "w", encoding="utf-8-sig", newline="") as f:  # with a byte-order mark
        writer = csv.writer(f)
        names = {name: header for header, name in DUMP_HEADERS.items()}
        writer.writerow([names.get(c, c) for c in builders.DUMP_COLUMNS])
        writer.writerows([{**builders.BASE_ROW, **r}[c] for c in builders.DUMP_COLUMNS] for r in rows)

    found = csv_report(spark, export, data, out).collect()
    rows_of = {r.table_name: r.row_count for r in found}
    assert rows_of == {"Raw Dump": 3, "Cleaned Sheet": 3, "Accessioned": 1, "Ordered": 1, "On-Hold": 1}
    filled = {(r.table_name, r.header): r.filled_values for r in found}
    assert filled["Raw Dump", "Patient Name"] == 2 and filled["Raw Dump", "clinical_notes"] == 3 and filled["On-Hold", "Patient Name"] == 0
    raw = {r["Order Number"]: r for r in read_report_table(spark, out, "Raw Dump").collect()}
    assert raw["T0001"]["clinical_notes"] == notes and raw["T2"]["Accession Status"] == " on-hold\t" and raw["T2"]["Total Payable Amount"] == "1250.50"
    accessioned = read_report_table(spark, out, "Accessioned")
    assert accessioned.columns == [
        "Accession Date", "Accession Status", "Order Number", "Patient Name", "Physician Full Name", "Facility/Hospital Name", "ASM",
        "Test Ordered", "Total Payable Amount", "Payment Type",
    ]
    assert accessioned.first()["Accession Date"] == "05-Dec-2025"
    with pytest.raises(KeyError):
        read_report_table(spark, out, "Summary")


def test_a_csv_export_needs_its_headers(spark, folders):
    data, out = folders
    export = os.path.join(data, "export.csv")
    for header, message in (("Order Number,Country", "lacks required columns"), (",".join([*DUMP_HEADERS, "ASM"]), "already has column")):
        with open(export, "w", encoding="utf-8") as f:
            f.write(header + "\n")
        with pytest.raises(DumpSchemaError, match=message):
            csv_report(spark, export, data, out)
    with pytest.raises(ValueError, match="parquet or csv"):
        ReportRun(spark, out, fmt="xlsx")


def test_csv_tables_with_every_line_take_less_room_than_their_text(spark, folders):
    data, out = folders
    rows = [{"order_number": f"T{i}", "clinical_notes": f"made-up note {i}\nfor a test"} for i in range(3000)]
    write_tables(spark, data, rows)
    export = os.path.join(data, "export")
    builders.dump(spark, rows).write.options(**CSV_OPTIONS).csv(export)
    text = sum(entry.stat().st_size for entry in os.scandir(export))

    rows_of = {r.table_name: r.row_count for r in csv_report(spark, export, data, out).collect()}
    assert rows_of["Raw Dump"] == rows_of["Cleaned Sheet"] == 3000
    run = os.path.join(out, "runs", latest_run(spark, out))
    written = sum(os.path.getsize(os.path.join(folder, name)) for part in ("raw_dump", "cleaned_sheet", "_staged") for folder, _, names in os.walk(os.path.join(run, part)) for name in names)
    assert written < text
    raw = read_report_table(spark, out, "Raw Dump")
    assert {(r["Order Number"], r["clinical_notes"]) for r in raw.collect()} == {(r["order_number"], r["clinical_notes"]) for r in rows}
