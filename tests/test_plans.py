"""Plan shape: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from orderlens import queries

PLAN_QUERIES = [
    "clean_customers", "clean_orders", "impute_global_median", "join_products", "monthly_revenue",
    "top_customers", "category_performance", "regional_analysis", "churn_flags_all_customers",
    "churn_as_of_month_ends", "cleaning_report", "cleaning_counters", "unmatched_audit", "kpi_totals",
    "sort_by_key", "input_guard", "landed_file_ingest", "file_quality", "approx_group_median_impute",
]

SLOW_PATHS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIR_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_stays_in_the_jvm_and_emits_no_pairs(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for node in SLOW_PATHS + PAIR_JOINS:
        assert node not in plan, (name, node)


def test_scan_reads_only_the_needed_column(spark, small_dir):
    plan = _plan(queries.parse_dates(spark, small_dir))
    assert "ReadSchema: struct<order_date:string>" in plan


def test_completed_filter_reaches_the_scan_of_cleaned_orders(spark, small_dir):
    text = queries.monthly_revenue(spark, small_dir)._jdf.queryExecution().toString()
    assert "EqualTo(status,completed)" in text
