"""Plan shape: broadcast lookups, no Python UDFs, no Cartesian products, pushdown into scans."""

from __future__ import annotations

import pytest

from labrev.plans import jobs
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["enriched_orders", "cleaned_orders", "adjusted_revenue_summary", "audit_findings", "monthly_adjusted_revenue",
     "territory_adjusted_revenue", "approx_patients_by_territory", "fanout_revenue_impact"],
)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_lookups_are_broadcast(spark):
    text = plan_text(jobs.enriched_orders(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_cohort_filter_reaches_the_scan_of_staged_rows(spark):
    df = jobs.cohort_totals(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status_clean)" in text or "EqualTo(status_clean,Accessioned)" in text


def test_invariants(spark):
    folder = data_dir("sf0.001")
    cleaned = jobs.cleaned_orders(spark, folder)
    n_cleaned = cleaned.count()
    tagged = jobs.tagged_cohorts(spark, folder)
    sizes = {r[0]: r[1] for r in tagged.groupBy("cohort").count().collect()}
    assert sizes.get("Accessioned", 0) == jobs.cohort_accessioned(spark, folder).count()
    assert sizes.get("Ordered", 0) == jobs.cohort_ordered(spark, folder).count()
    assert sum(sizes.values()) <= n_cleaned
    assert jobs.orders_this_month(spark, folder).count() + jobs.orders_previous_months(spark, folder).count() == n_cleaned
    assert jobs.join_creator_territory(spark, folder).count() == jobs.ingest_order_dump(spark, folder).count()
    assert cleaned.repartition(3).distinct().count() == n_cleaned
