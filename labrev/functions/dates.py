"""Timestamps from text in configured date layouts, and report date text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from labrev.config import DATE_LAYOUTS, DATE_LAYOUTS_SETTING

# A date may be followed by one space and H:mm or H:mm:ss on a 24-hour clock.
_TIME = r"( (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
_DIGITS = {"d": r"(\d{1,2})", "dd": r"(\d{2})", "M": r"(\d{1,2})", "MM": r"(\d{2})", "yyyy": r"(\d{4})"}

REPORT_DATE_FORMAT = "dd-MMM-yyyy"


def layout_pattern(layouts: Sequence[str]) -> tuple[str, str]:
    """A regular expression for texts in any of the layouts, and what puts them in the order year, month, day.

    A layout holds ``d`` or ``dd``, ``M`` or ``MM`` and ``yyyy`` once each, with any
    other characters between them. Where several fit a text, the first one listed holds.
    """
    choices, groups, n = [], {"y": "", "M": "", "d": ""}, 0
    for layout in layouts:
        parts = re.findall(r"d+|M+|y+|[^dMy]+", layout)
        numbers = [p for p in parts if p[0] in groups]
        if sorted(p[0] for p in numbers) != ["M", "d", "y"] or not set(numbers) <= set(_DIGITS):
            raise ValueError(f"a date layout needs d or dd, M or MM, and yyyy, got {layout!r}")
        for p in numbers:
            n += 1
            groups[p[0]] += f"${n}"
        choices.append("".join(_DIGITS.get(p) or re.escape(p) for p in parts))
    return f"^(?:{'|'.join(choices)}){_TIME}\\z", f"{groups['y']}-{groups['M']}-{groups['d']}${n + 1}"


def date_layouts(spark: SparkSession) -> list[str]:
    """The session's comma-separated layouts, so that a new one needs no code change."""
    return spark.conf.get(DATE_LAYOUTS_SETTING, ",".join(DATE_LAYOUTS)).split(",")


def parse_timestamp(c: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse a time text into TIMESTAMP_NTZ; null when no layout fits or there is no such date.

    Each value is read on its own, so layouts may mix within a column; a missing
    time means midnight.
    """
    pattern, in_order = layout_pattern(layouts)
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, in_order).try_cast("timestamp_ntz"))


def format_report_date(c: Column) -> Column:
    """Render a timestamp as ``03-Dec-2025``; null stays null."""
    return F.date_format(c, REPORT_DATE_FORMAT)
