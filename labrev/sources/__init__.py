"""Readers for the order dump, the lookups and the rule lists, and the report sink."""

from labrev.sources.dump import check_dump_columns, ingest_order_dump, read_order_dump_csv
from labrev.sources.lookups import (
    read_cancelled_patients,
    read_creator_lookup,
    read_physician_lookup,
    read_rule_lists,
)
from labrev.sources.tables import ReportInputs, read_table

__all__ = [
    "ReportInputs",
    "check_dump_columns",
    "ingest_order_dump",
    "read_cancelled_patients",
    "read_creator_lookup",
    "read_order_dump_csv",
    "read_physician_lookup",
    "read_rule_lists",
    "read_table",
]
