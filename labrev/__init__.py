"""labrev: month-to-date revenue reporting for diagnostic-lab order dumps, on Spark.

The library classifies raw order lines by business line and payment type,
attaches sales territories from two hand-kept lookups, splits billable orders
into status cohorts, audits patients that are matched, duplicated, cancelled or
returning, and totals the adjusted month-to-date revenue. Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole report.
"""

from labrev.config import BusinessRules, ReportPeriod

__all__ = ["BusinessRules", "ReportPeriod"]
