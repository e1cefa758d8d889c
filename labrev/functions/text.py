"""Text cleaning: missing-value tokens, Unicode strip and letter-run title case."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labrev.config import NA_TOKENS

# Outer white space of every Unicode kind (spaces, tabs, no-break spaces, ...).
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"
# A text split into maximal runs of letters and runs of anything else.
_LETTER_RUNS = r"\p{L}+|\P{L}+"


def null_missing_tokens(c: Column, tokens: Sequence[str | Column] = NA_TOKENS) -> Column:
    """Null for a value exactly equal to a missing-value token, else the value.

    For many columns, pass the tokens as literal columns made once: this keeps planning fast.
    """
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strip_whitespace(c: Column) -> Column:
    """Remove outer white space of every Unicode kind; ``trim`` only removes spaces."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Non-letters stay as they are and split runs, so ``on-hold`` becomes
    ``On-Hold`` (``initcap`` alone would give ``On-hold``). Null stays null.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def clean_label(text: str) -> str:
    """The same strip and title case for a Python string, used on constant labels."""
    return re.sub(r"[^\W\d_]+", lambda run: run[0][:1].upper() + run[0][1:].lower(), text.strip())


def in_list(c: Column, values: tuple[str, ...] | list[str]) -> Column:
    """Exact, case-sensitive membership that is false, never null, for a null value."""
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(*values), F.lit(False))


def contains_service(c: Column) -> Column:
    """True when the text holds the letters ``service`` in any case; false for null."""
    return F.coalesce(F.lower(c).contains("service"), F.lit(False))
