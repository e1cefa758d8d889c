"""Amounts in rupees: parsing, exact totals and report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labrev.functions.text import strip_whitespace

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# A plain decimal number, after outer white space and group commas are removed.
_PLAIN_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def parse_amount(c: Column) -> Column:
    """Read an amount text such as ``12,500`` or ``11250.50`` as decimal(18,2).

    Outer white space and every comma are removed; anything that is then not a
    plain decimal number (``TBD``, ``1e5``) becomes null.
    """
    text = F.regexp_replace(strip_whitespace(c), ",", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))


def total(c: Column) -> Column:
    """Exact sum as decimal(28,2); an empty or all-null input gives 0, not null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def rupees_text(c: Column) -> Column:
    """``₹1,234,567.50``: rupee sign, grouped integer digits and two decimals."""
    return F.concat(F.lit("₹"), F.format_number(c, 2))
