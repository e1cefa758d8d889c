"""The raw order dump: schema checks, missing-value tokens and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.config import NA_TOKENS, REQUIRED_DUMP_COLUMNS, RESERVED_DUMP_COLUMNS
from labrev.functions.money import parse_amount
from labrev.functions.text import null_missing_tokens

# Export headers of the lab system and the names the engine uses for them.
DUMP_HEADERS = {
    "Order Number": "order_number",
    "Patient Name": "patient_name",
    "Physician Full Name": "physician_name",
    "Facility/Hospital Name": "facility",
    "Country": "country",
    "Order Created By": "created_by",
    "Payment Status": "payment_status",
    "Sample Category": "sample_category",
    "Order Type": "order_type",
    "Accession Status": "accession_status",
    "Order Created Date": "order_created_date",
    "Accession Timestamp": "accession_timestamp",
    "Sample Collection TimeStamp": "collection_timestamp",
    "Test Ordered": "test_ordered",
    "Total Payable Amount": "amount",
}

# The same for the columns that the report derives.
DERIVED_HEADERS = {
    "Accession Date": "accession_date",
    "Business": "business",
    "Payment Type": "payment_type",
    "ASM": "asm",
    "Region": "region",
    "Order Date V2": "order_date_v2",
    "Accession Timestamp V2": "accession_timestamp_v2",
    "Sample Collection Timestamp V2": "collection_timestamp_v2",
    "Accession Status Clean": "status_clean",
    "Business Clean": "business_clean",
}


def with_display_headers(df: DataFrame) -> DataFrame:
    """Columns under the headers that people know; others keep their names."""
    return df.withColumnsRenamed({name: header for header, name in (DUMP_HEADERS | DERIVED_HEADERS).items()})


#: Quotes are doubled and white space is kept, so that every text is read as it was written.
CSV_OPTIONS = {
    "header": True, "escape": '"', "encoding": "UTF-8", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

#: For writing tables with every dump row, which as plain text take over ten times their size in Parquet. A file with
#: line breaks in its values is read by one task, so compression costs no parallel reading, but files need a bound.
WHOLE_DUMP_CSV = {**CSV_OPTIONS, "compression": "gzip", "maxRecordsPerFile": 250_000}


class DumpSchemaError(ValueError):
    """The dump lacks a required column or brings a column the report derives."""


def check_dump_columns(dump: DataFrame) -> None:
    """Require the 15 report columns and refuse a dump with its own asm or region."""
    names = set(dump.columns)
    missing = [c for c in REQUIRED_DUMP_COLUMNS if c not in names]
    if missing:
        raise DumpSchemaError(f"order dump lacks required columns: {', '.join(missing)}")
    clashing = [c for c in dump.columns if c.strip().lower() in RESERVED_DUMP_COLUMNS]
    if clashing:
        raise DumpSchemaError(
            f"order dump already has column(s) {', '.join(clashing)}; manager and region "
            "come from the lookups, so remove them from the export"
        )


def ingest_order_dump(dump: DataFrame) -> DataFrame:
    """The Raw Dump table: every row and column, missing tokens nulled, amount parsed.

    Text columns keep their exact text, case and white space included; only a
    value exactly equal to a missing-value token becomes null. ``amount`` becomes
    decimal(18,2). Extra columns pass through in their place.
    """
    check_dump_columns(dump)
    columns, tokens = [], [F.lit(t) for t in NA_TOKENS]
    for name, dtype in dump.dtypes:
        c = F.col(f"`{name}`")
        if dtype == "string":
            c = null_missing_tokens(c, tokens)
        if name == "amount":
            c = parse_amount(c)
        columns.append(c.alias(name))
    return dump.select(*columns)


def read_order_dump_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a dump exported as CSV with a header (a UTF-8 BOM is tolerated).

    Every column is read as text and export headers are renamed to engine names;
    unknown headers pass through. ``multi_line`` allows quoted newlines in notes,
    but makes each file one split, so large exports should come as many files.
    """
    raw = spark.read.options(**CSV_OPTIONS, inferSchema=False, multiLine=multi_line).csv(path)
    renamed = raw.withColumnsRenamed({k: v for k, v in DUMP_HEADERS.items() if k in raw.columns})
    return renamed.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in renamed.columns])
