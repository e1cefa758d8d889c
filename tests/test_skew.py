"""Hot keys on the shuffle-join path: one booking account and one physician carry over a third of all lines."""

from __future__ import annotations

from collections import Counter

import pytest

from labrev.config import BusinessRules, ReportPeriod
from labrev.operators import audits, cohorts, totals
from labrev.plans.pipeline import enrich
from labrev.sources.dump import ingest_order_dump
from tests import builders


def made_up_rows(n: int) -> list[dict]:
    rows = []
    for i in range(n):
        hot = i % 5 < 2
        rows.append(
            {
                "order_number": f"T{i:05d}",
                "patient_name": "Walk-in Patient" if i % 7 == 0 else (None if i % 11 == 0 else f"Patient {i % 40}"),
                "created_by": "frontdesk@example.com" if hot else (None if i % 13 == 0 else f"rep{i % 9}@example.com"),
                "physician_name": "Dr. Self" if hot else (None if i % 17 == 0 else f"Dr. {i % 23}"),
                "accession_status": ["Ordered", "Accessioned", "collected", "On-Hold", "Problem Case"][i % 5],
                "order_created_date": f"{1 + i % 9:02d}-{12 if i % 3 else 11}-2025 10:{i % 60:02d}",
                "test_ordered": f"Panel {i % 4}",
                "amount": str(1000 + 250 * (i % 6)),
            }
        )
    return rows


def summary_and_lines(spark, rows, rules):
    creator = builders.creator_lookup(
        spark,
        [(1, "frontdesk@example.com", None, "West", "x"), (2, "rep1@example.com", "M1", None, "x"), (3, None, "M0", "North", "x")],
    )
    physician = builders.physician_lookup(
        spark,
        [("Dr. Self", "F1", "East", None, None), ("Dr. Self", "F2", "East", None, None), (None, "FN", None, None, None)]
        + [(f"Dr. {k}", f"F{k}", "South", None, None) for k in range(23)],
    )
    enriched = enrich(ingest_order_dump(builders.dump(spark, rows)), creator, physician, rules)
    period = ReportPeriod()
    cleaned = cohorts.cleaned_orders(enriched, period)
    acc, ordd = cohorts.cohort_accessioned(cleaned, period), cohorts.cohort_ordered(cleaned, period)
    names = builders.cancelled(spark, ["Walk-in Patient", "Patient 3"])
    summary = totals.revenue_summary(
        acc, ordd, audits.matched_patient_lines(acc, ordd), audits.cancelled_in_ordered(ordd, names),
        audits.duplicate_patients(ordd),
    )
    return Counter(map(tuple, enriched.collect())), summary.collect(), enriched


@pytest.fixture()
def shuffle_only(spark):
    saved = {k: spark.conf.get(k, None) for k in (
        "labrev.lookup.broadcastMaxRows", "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )}
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_shuffle_join_path_matches_broadcast_path(spark, shuffle_only):
    rules = BusinessRules.from_table(builders.rule_lists(spark))
    rows = made_up_rows(3000)
    broadcast_rows, broadcast_summary, broadcast_plan = summary_and_lines(spark, rows, rules)
    assert "BroadcastHashJoin" in broadcast_plan._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("labrev.lookup.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    shuffled_rows, shuffled_summary, shuffled = summary_and_lines(spark, rows, rules)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    # AQE splits the hot creator and physician partitions of both lookup joins.
    assert plan.count("SortMergeJoin(skew=true)") >= 2

    assert shuffled_rows == broadcast_rows
    assert shuffled_summary == broadcast_summary
    # Lookup fan-out: each hot line appears once per listed row of its physician.
    assert sum(shuffled_rows.values()) == 3000 + 1200
