"""Column expressions built only from Spark built-ins, so they stay in the JVM."""

from labrev.functions.dates import format_report_date, parse_timestamp
from labrev.functions.money import parse_amount, rupees_text, total
from labrev.functions.text import (
    clean_label,
    contains_service,
    in_list,
    null_missing_tokens,
    strip_whitespace,
    title_case,
)

__all__ = [
    "clean_label",
    "contains_service",
    "format_report_date",
    "in_list",
    "null_missing_tokens",
    "parse_amount",
    "parse_timestamp",
    "rupees_text",
    "strip_whitespace",
    "title_case",
    "total",
]
