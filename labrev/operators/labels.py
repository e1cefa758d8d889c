"""Parsed order times and the clean labels that cohort filters compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.config import BUSINESS_LABELS
from labrev.functions.dates import date_layouts, parse_timestamp
from labrev.functions.text import clean_label, strip_whitespace, title_case


def parse_order_dates(df: DataFrame) -> DataFrame:
    """Add order_ts, accession_ts and collection_ts, each null when its text is unreadable."""
    layouts = date_layouts(df.sparkSession)
    texts = {"order_ts": "order_created_date", "accession_ts": "accession_timestamp", "collection_ts": "collection_timestamp"}
    return df.withColumns({ts: parse_timestamp(F.col(text), layouts) for ts, text in texts.items()})


def clean_status(c: Column) -> Column:
    """Outer Unicode white space removed, then letter-run title case: `` on-hold `` -> ``On-Hold``."""
    return title_case(strip_whitespace(c))


def clean_business(c: Column) -> Column:
    """The clean form of a business line label (``Service FOC`` -> ``Service Foc``).

    Business lines are a fixed set of labels, so their clean forms are worked out
    once when the plan is built instead of once per row.
    """
    chain = None
    for label in BUSINESS_LABELS:
        cond = c == label
        chain = F.when(cond, clean_label(label)) if chain is None else chain.when(cond, clean_label(label))
    return chain.otherwise(clean_status(c))


def normalise_labels(df: DataFrame) -> DataFrame:
    """Add status_clean from accession_status and business_clean from business."""
    return df.withColumns(
        {"status_clean": clean_status(F.col("accession_status")), "business_clean": clean_business(F.col("business"))}
    )
