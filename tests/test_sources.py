"""Reading a CSV export and hand-kept lookups with untidy headers."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from labrev.operators.territory import creator_territory_map
from labrev.sources.dump import ingest_order_dump, read_order_dump_csv
from labrev.sources.lookups import read_creator_lookup, read_physician_lookup

HEADER = (
    "Order Number,Patient Name,Physician Full Name,Facility/Hospital Name,Country,Order Created By,Payment Status,"
    "Sample Category,Order Type,Accession Status,Order Created Date,Accession Timestamp,Sample Collection TimeStamp,"
    "Test Ordered,Total Payable Amount,Courier"
)


def test_csv_with_bom_quotes_newlines_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="labrev-csv-test-")
    path = os.path.join(folder, "dump.csv")
    # A made-up two-line export: a quoted amount with a comma, a note-like quoted field with a newline.
    body = (
        "﻿" + HEADER + "\n"
        'X1,"Doe, Jane",Dr. A,City Hospital,India,rep@example.com,Paid,Service,MOU,Ordered,03-12-2025 10:30,,'
        '03-12-2025 11:00,"Panel ""A""\nsecond line","12,500",NA\n'
        "X2,NA,N/A,,India,rep@example.com,FOC,Service,Retail,Accessioned,04-12-2025,,,Panel B,TBD,courier 1\n"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    df = ingest_order_dump(read_order_dump_csv(spark, path))
    assert df.columns[0] == "order_number" and df.columns[-1] == "Courier"
    rows = {r.order_number: r for r in df.collect()}
    assert rows["X1"].patient_name == "Doe, Jane"
    assert rows["X1"].test_ordered == 'Panel "A"\nsecond line'
    assert rows["X1"].amount == Decimal("12500.00")
    assert rows["X1"].Courier is None
    assert rows["X2"].patient_name is None and rows["X2"].physician_name is None and rows["X2"].facility is None
    assert rows["X2"].amount is None


def test_lookup_headers_are_trimmed_and_renamed(spark):
    creator = spark.createDataFrame(
        [("a@example.com", "M1", "West"), ("a@example.com", "M2", "East")], "` Email - Id ` string, `ASM NAME` string, `Region ` string"
    )
    df = read_creator_lookup(creator)
    assert {"email_id", "asm_name", "region", "row_ord"} <= set(df.columns)
    assert [tuple(r) for r in creator_territory_map(df).collect()] == [("a@example.com", "M1", "West")]
    physician = read_physician_lookup(spark.createDataFrame([("Dr. A",)], "`Doctor Name` string"))
    assert physician.columns == ["doctor_name", "asm", "region"]


def test_first_row_of_several_lookup_files_wins(spark, tmp_path):
    # Made up: the account is in both files, many rows apart, and the later file is the larger one.
    for name, managers in (("1.csv", range(3000, 3100)), ("2.csv", range(3000))):
        lines = [f"{'a' if m % 100 == 7 else f'b{m}'}@example.com,M{m},West" for m in managers]
        (tmp_path / name).write_text("\n".join(["Email - Id,ASM NAME,Region", *lines]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lookup = read_creator_lookup(spark.read.option("header", True).csv(str(tmp_path)))
        assert lookup.rdd.getNumPartitions() > 4
        found = {r.created_by: r.asm for r in creator_territory_map(lookup).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found["a@example.com"] == "M3007" and len(found) == 3100 - 31 + 1
