"""The whole month-to-date report as one run: build every table and write it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labrev.config import ReportPeriod
from labrev.operators import audits, cohorts, sheets, totals
from labrev.plans.pipeline import Audit, enrich
from labrev.session import shared_dir
from labrev.sources.dump import ingest_order_dump, read_order_dump_csv
from labrev.sources.sinks import ReportRun
from labrev.sources.tables import ReportInputs

# Report tables in write order; the optional ones are written only when they have rows.
ALWAYS_WRITTEN = ("Accessioned", "Ordered", "Raw Dump", "Cleaned Sheet", "Audit Findings", "Summary")
WRITTEN_IF_NOT_EMPTY = ("Problem Case", "On-Hold", "Cancelled")


def run_report(
    inputs: ReportInputs, report_dir: str, period: ReportPeriod, spark: SparkSession, fmt: str = "parquet", workbook_only: bool = False
) -> ReportRun:
    """Build and write every report table of one run, then commit the run.

    Each table is built from those written before it: the dump is parsed once, into
    the Raw Dump, and joined to the lookups once, into the Cleaned Sheet. Cohorts and
    audits read the lines of the period from there, and the history as distinct
    (patient, amount) pairs. ``workbook_only`` leaves out the findings and the summary.
    """
    run = ReportRun(spark, report_dir, fmt=fmt)
    raw = run.write_and_read("Raw Dump", ingest_order_dump(inputs.order_dump))
    enriched = enrich(raw, inputs.creator_lookup, inputs.physician_lookup, inputs.rules)
    enriched = sheets.enriched_from_sheet(run.write_and_read("Cleaned Sheet", sheets.cleaned_sheet(enriched)))

    lines = cohorts.cleaned_orders(enriched, period).where(period.in_period(F.col("order_ts")))
    audit = Audit(cleaned=run.stage("period_orders", lines), cancelled_patients=inputs.cancelled_patients, period=period)
    run.write("Accessioned", sheets.sheet_accessioned(audit.accessioned))
    run.write("Ordered", sheets.sheet_ordered(audit.ordered))
    optional = {
        "Problem Case": sheets.sheet_problem_case(audit.problem_case),
        "On-Hold": sheets.sheet_on_hold(audit.on_hold),
        "Cancelled": audit.cancelled,
    }
    for name in WRITTEN_IF_NOT_EMPTY:
        if not optional[name].isEmpty():
            run.write(name, optional[name])
    if not workbook_only:
        history = cohorts.orders_previous_months(enriched.where(cohorts.is_billable_service()), period)
        returning = run.stage("returning_patients", audits.repeat_patients(audit.this_month, history))
        run.write("Audit Findings", audits.audit_findings(replace(audit, earlier=lambda: returning).findings_lists()))
        run.write("Summary", totals.summary_lines(audit.summary))
    run.commit()
    return run


def _report_dir(spark: SparkSession, name: str) -> str:
    """A folder in the one that ``spark.checkpoint.dir`` names, the same for every session, so a later run takes the place of the last."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/{name}"


def build_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None, period: ReportPeriod | None = None
) -> DataFrame:
    """Run the report over the tables under ``data_dir`` and list what was written.

    ``report_dir`` defaults to ``report`` in the shared folder. Returns
    (table_name, row_count), one row per table written.
    """
    report_dir = report_dir or _report_dir(spark, "report")
    run = run_report(ReportInputs.from_dir(spark, data_dir), report_dir, period or ReportPeriod(), spark)
    rows = [(t["table_name"], t["row_count"]) for t in run.written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def csv_report(
    spark: SparkSession, dump_csv: str, data_dir: str, report_dir: str | None = None, period: ReportPeriod | None = None
) -> DataFrame:
    """Run the report on the lab system's CSV export and write the workbook's tables as CSV with display headers.

    ``data_dir`` holds the lookups, rule lists and cancelled patients; ``report_dir``
    defaults to ``csv-report`` in the shared folder. Returns, for each column of each table
    written, (table_name, column_no, header, row_count, filled_values).
    """
    inputs = ReportInputs(spark, data_dir, order_dump=read_order_dump_csv(spark, dump_csv))
    run = run_report(inputs, report_dir or _report_dir(spark, "csv-report"), period or ReportPeriod(), spark, fmt="csv", workbook_only=True)
    rows = [
        (t["table_name"], number, c["header"], t["row_count"], c["filled_values"])
        for t in run.written
        for number, c in enumerate(t["columns"], start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_no int, header string, row_count bigint, filled_values bigint")
