"""Streams over small made-up dump files, stopped and restarted from their checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter
from decimal import Decimal

from labrev.config import BusinessRules, ReportPeriod
from labrev.operators import audits, cohorts, totals
from labrev.plans.pipeline import enrich
from labrev.sources.dump import ingest_order_dump
from labrev.streaming import latest_summary, start_enrichment_stream, start_revenue_stream
from tests import builders

ROWS = [
    {},
    {},
    {"order_number": "T2", "accession_status": "Accessioned", "test_ordered": "Panel 2"},
    {"order_number": "T3", "patient_name": "Late Patient", "order_created_date": "20-11-2025 09:00"},
    {"order_number": "T4", "patient_name": "Late Patient", "order_created_date": "04-12-2025 09:00"},
    {"order_number": "T5", "patient_name": None, "amount": "TBD"},
    {"order_number": "T6", "accession_status": " on-hold "},
]


def batch_summary(spark, dump, rules, period):
    cleaned = cohorts.cleaned_orders(
        enrich(ingest_order_dump(dump), builders.creator_lookup(spark), builders.physician_lookup(spark), rules), period
    )
    acc, ordd = cohorts.cohort_accessioned(cleaned, period), cohorts.cohort_ordered(cleaned, period)
    names = builders.cancelled(spark, ["Test Patient"])
    return totals.revenue_summary(
        acc, ordd, audits.matched_patient_lines(acc, ordd), audits.cancelled_in_ordered(ordd, names),
        audits.duplicate_patients(ordd),
    ).collect()


def test_streams_survive_restart_and_match_batch(spark):
    base = tempfile.mkdtemp(prefix="labrev-stream-test-")
    landing = os.path.join(base, "landing")
    rules = BusinessRules.from_table(builders.rule_lists(spark))
    period = ReportPeriod()
    dump = builders.dump(spark, ROWS)
    creator, physician = builders.creator_lookup(spark), builders.physician_lookup(spark)
    names = builders.cancelled(spark, ["Test Patient"])

    def run():
        start_enrichment_stream(
            spark, landing, dump.schema, creator, physician, rules, os.path.join(base, "enriched"), os.path.join(base, "ck1")
        ).awaitTermination()
        start_revenue_stream(
            spark, landing, dump.schema, creator, physician, rules, names, os.path.join(base, "state"),
            os.path.join(base, "ck2"), period,
        ).awaitTermination()

    # The later waves bring a copy of an earlier row and an older order that arrives late.
    builders.dump(spark, ROWS[4:]).write.mode("append").parquet(landing)
    run()
    builders.dump(spark, ROWS[:2]).write.mode("append").parquet(landing)
    run()
    run()
    builders.dump(spark, ROWS[2:4]).write.mode("append").parquet(landing)
    run()

    expected = enrich(ingest_order_dump(dump), creator, physician, rules)
    got = spark.read.parquet(os.path.join(base, "enriched"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert latest_summary(spark, os.path.join(base, "state")).collect() == batch_summary(spark, dump, rules, period)


def test_revenue_stream_counts_once_across_batches_and_after_a_replay(spark):
    base = tempfile.mkdtemp(prefix="labrev-replay-test-")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    creator, physician = builders.creator_lookup(spark), builders.physician_lookup(spark)
    rules, names = BusinessRules.from_table(builders.rule_lists(spark)), builders.cancelled(spark, ["Called Off"])
    line = lambda number, patient, amount, **more: {"order_number": number, "patient_name": patient, "amount": amount, **more}

    def land_and_run(rows, checkpoint):
        dump = builders.dump(spark, rows)
        dump.write.mode("append").parquet(landing)
        start_revenue_stream(
            spark, landing, dump.schema, creator, physician, rules, names, state, os.path.join(base, checkpoint)
        ).awaitTermination()
        return tuple(latest_summary(spark, state).first())

    def summary(*sums):
        return tuple(Decimal(s) for s in sums)

    # Accessioned, Ordered, matched, cancelled, duplicate, all deductions, adjusted.
    first = [line("A", "Once", "100"), line("B", "Called Off", "30"), line("C", None, "7"), line("D", None, "7")]
    assert land_and_run(first, "ck") == summary(0, 144, 0, 30, 0, 30, 114)
    # A second order with the same test and amount makes a duplicate, deducted once; the repeated row adds nothing.
    second = [first[0], line("E", "Once", "100"), line("F", "Called Off", "5", accession_status="Accessioned")]
    after_second = summary(5, 244, 35, 30, 100, 165, 79)
    assert land_and_run(second, "ck") == after_second

    # A stop before the second batch was recorded as done: the same batch runs again.
    unfinished = lambda folder, found: [f for f in found if os.path.basename(folder) == "commits" and f.strip(".").split(".")[0] == "1"]
    shutil.copytree(os.path.join(base, "ck"), os.path.join(base, "replayed"), ignore=unfinished)
    third = [line("G", "Once", "1", accession_status="Accessioned"), second[1]]
    assert land_and_run(third, "replayed") == summary(6, 244, 136, 30, 100, 266, -22)
    assert len(os.listdir(os.path.join(state, "patients", "batch=000000000001"))) == 2
