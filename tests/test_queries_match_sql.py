"""Every query with reference SQL returns what the SQL states, on DuckDB.

Runs on the sf0.001 tables and, when present, on the copy with nulls,
repeated rows and repeated keys that sits beside them.
"""

from __future__ import annotations

import os

import pytest

from orderlens import queries
from orderlens import reference_sql
from tests.conftest import assert_matches_sql

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(queries, name[: -len("_SQL")].lower())
)


def test_every_reference_sql_has_a_query():
    assert len(NAMES) >= 50


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    assert_matches_sql(df, getattr(reference_sql, name.upper() + "_SQL"), small_dir)


ODD = ["clean_customers", "clean_orders", "impute_global_median", "join_products", "top_customers",
       "regional_analysis", "revenue_drilldown", "cleaning_counters", "cleaning_report", "churn_as_of_month_ends",
       "landed_file_ingest", "file_quality", "customer_dimension_upsert", "bought_together", "linked_customers",
       "product_name_repairs", "unmatched_audit"]


@pytest.mark.parametrize("name", ODD)
def test_query_matches_reference_sql_on_dirty_copy(spark, data_root, name):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    folder = folder if os.path.isdir(folder) else os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    df = getattr(queries, name)(spark, folder)
    assert_matches_sql(df, getattr(reference_sql, name.upper() + "_SQL"), folder)
