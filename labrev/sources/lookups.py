"""The creator and physician lookups, the cancelled list and the rule lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hand-kept lookup headers and their engine names.
CREATOR_HEADERS = {"Email - Id": "email_id", "ASM NAME": "asm_name", "Region": "region"}
PHYSICIAN_HEADERS = {"Doctor Name": "doctor_name", "Physician Full Name": "doctor_name", "ASM": "asm", "Region": "region"}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names, as hand-kept sheets often carry it."""
    return df.toDF(*[str(c).strip() for c in df.columns])


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns and v not in df.columns}
    return df.withColumnsRenamed(present)


def _file_position(df: DataFrame) -> Column:
    """What sorts rows as their files hold them; rows that no file holds keep the table's order."""
    own = F.monotonically_increasing_id()
    if not df.inputFiles():
        return own
    return F.struct("_metadata.file_path", "_metadata.file_block_start", own.alias("row"))


def read_creator_lookup(df: DataFrame) -> DataFrame:
    """Booking account -> manager and region, with the file position ``row_ord``.

    Without ``row_ord`` the lookup has to be as it was read: rows are placed by the name
    of their file and their position in it, however many tasks read them.
    """
    if "row_ord" not in trim_headers(df).columns:
        df = df.withColumn("row_ord", _file_position(df))
    df = _rename(trim_headers(df), CREATOR_HEADERS)
    for name in ("email_id", "asm_name", "region"):
        if name not in df.columns:
            raise ValueError(f"creator lookup lacks column {name}")
    return df


def read_physician_lookup(df: DataFrame) -> DataFrame:
    """Physician -> fallback manager and region; a missing asm or region column is all null."""
    df = _rename(trim_headers(df), PHYSICIAN_HEADERS)
    if "doctor_name" not in df.columns:
        raise ValueError("physician lookup lacks column doctor_name")
    for name in ("asm", "region"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df


def read_cancelled_patients(df: DataFrame) -> DataFrame:
    df = trim_headers(df)
    if "patient_name" not in df.columns:
        raise ValueError("cancelled list lacks column patient_name")
    return df


def read_rule_lists(df: DataFrame) -> DataFrame:
    df = trim_headers(df)
    for name in ("list_name", "list_value"):
        if name not in df.columns:
            raise ValueError(f"rule lists lack column {name}")
    return df
