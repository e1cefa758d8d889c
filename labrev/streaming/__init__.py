"""Structured Streaming jobs: enrich dump files as they land, keep the summary current."""

from labrev.streaming.enrich_stream import start_enrichment_stream
from labrev.streaming.revenue_stream import latest_summary, start_revenue_stream

__all__ = ["latest_summary", "start_enrichment_stream", "start_revenue_stream"]
