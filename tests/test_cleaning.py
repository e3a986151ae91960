"""Cleaning: deduplication, exact medians and imputation, on small hand-made tables."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest
from orderlens.operators import cleaning, medians
from tests.helpers import customers, orders


def test_latest_signup_wins_and_null_dates_rank_last(spark):
    raw = customers(spark, [
        ("C1", "Ann", "a@x.io", "North", "31/01/2023"),
        ("C1", "Ann", "a@x.io", "Moved", "2023-06-01"),
        ("C1", "Ann", "a@x.io", "South", "invalid-date"),
        ("C2", "Bo", "b@x.io", "East", "junk"),
        ("C2", "Bo", "b@x.io", "East", "junk"),
    ])
    out = {r.customer_id: r for r in cleaning.clean_customers(raw).collect()}
    assert out["C1"].region == "Moved" and out["C1"].signup_date == datetime.date(2023, 6, 1)
    assert out["C2"].signup_date is None
    assert len(out) == 2


def test_ties_on_date_break_by_cleaned_name_email_region(spark):
    raw = customers(spark, [
        ("C1", "Zed", "z@x.io", "North", "2023-01-01"),
        ("C1", " Amy", "y@x.io", "North", "01/01/2023"),
        ("C1", None, "a@x.io", "North", "2023-01-01"),
    ])
    (row,) = cleaning.clean_customers(raw).collect()
    assert row.name == "Amy"


def test_ids_are_exact_and_null_ids_form_one_group(spark):
    raw = customers(spark, [
        ("C1", "A", None, None, "2023-01-01"),
        ("C1 ", "B", None, None, "2023-01-01"),
        (None, "C", None, None, "2023-01-01"),
        ("NA", "D", None, None, "2024-01-01"),
    ])
    out = cleaning.clean_customers(raw).collect()
    ids = sorted((r.customer_id or "<null>") for r in out)
    assert ids == ["<null>", "C1", "C1 "]
    null_row = [r for r in out if r.customer_id is None][0]
    assert null_row.name == "D" and null_row.region == "Unknown" and null_row.is_valid_email is False


def test_dedup_does_not_depend_on_partitioning(spark, small_dir):
    from orderlens.sources import tables
    raw = tables.raw_customers(spark, small_dir)
    a = sorted(map(tuple, cleaning.clean_customers(raw).collect()), key=str)
    b = sorted(map(tuple, cleaning.clean_customers(raw.repartition(7)).collect()), key=str)
    assert a == b


def _amounts(spark, rows, **kw):
    typed = cleaning.typed_orders(orders(spark, rows))
    return {r.order_id: r.amount for r in cleaning.impute_amounts(typed, **kw).collect()}


def test_group_then_global_median_includes_filled_values(spark):
    rows = [
        ("o1", "c", "A", "10", "2024-01-01", "done"),
        ("o2", "c", "A", "20", "2024-01-01", "done"),
        ("o3", "c", "A", None, "2024-01-01", "done"),
        ("o4", "c", "A", "", "2024-01-01", "done"),
        ("o5", "c", "B", "100", "2024-01-01", "done"),
        ("o6", "c", "C", "oops", "2024-01-01", "done"),
    ]
    got = _amounts(spark, rows)
    # A's nulls take A's median 15; the global median over 10, 20, 15, 15, 100 is 15.
    assert got["o3"] == got["o4"] == 15.0
    assert got["o6"] == 15.0
    assert got["o5"] == 100.0


def test_row_without_product_loses_its_amount_unless_kept(spark):
    rows = [
        ("o1", "c", "A", "10", None, None),
        ("o2", "c", "A", "20", None, None),
        ("o3", "c", None, "999", None, None),
    ]
    assert _amounts(spark, rows)["o3"] == 15.0
    assert _amounts(spark, rows, keep_ungrouped=True)["o3"] == 999.0


def test_keep_ungrouped_null_amount_takes_global_median(spark):
    rows = [
        ("o1", "c", "A", "10", None, None),
        ("o2", "c", "A", "30", None, None),
        ("o3", "c", None, "5", None, None),
        ("o4", "c", None, None, None, None),
    ]
    got = _amounts(spark, rows, keep_ungrouped=True)
    assert got["o4"] == 10.0  # median of 10, 30, 5


def test_no_amount_anywhere_stays_null(spark):
    got = _amounts(spark, [("o1", "c", "A", None, None, None), ("o2", "c", None, "x", None, None)])
    assert got == {"o1": None, "o2": None}


def test_drop_unidentified_keeps_rows_missing_one_id(spark):
    raw = orders(spark, [
        (None, None, "A", "1", None, None),
        ("NA", "", "A", "1", None, None),
        ("o1", None, "A", "1", None, None),
        (None, "c1", "A", "1", None, None),
    ])
    assert cleaning.drop_unidentified(raw).count() == 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["hot", "a", "b", "neg", "one"]:
        n = {"hot": 400, "one": 1}.get(g, rnd.randint(2, 40))
        for _ in range(n):
            v = rnd.choice([rnd.uniform(-1e6, 1e6), round(rnd.uniform(0, 100), 2), 0.0, 1e-7, 12345.678])
            if g == "neg":
                v = -abs(v)
            rows.append((g, v))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in medians.exact_median(df, "v", ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        expected = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == expected, g
    (glob,) = medians.exact_median(df, "v").collect()
    allv = sorted(v for _, v in rows if v is not None)
    assert glob.median == (allv[(len(allv) - 1) // 2] + allv[len(allv) // 2]) / 2
    assert statistics.median(allv) == pytest.approx(glob.median)


def test_clean_orders_columns_and_month(spark):
    raw = orders(spark, [("o1", "c1", "A", "5", "2024-3-9", " COMPLETED ")])
    (row,) = cleaning.clean_orders(raw).collect()
    assert row.asDict() == {
        "order_id": "o1", "customer_id": "c1", "product": "A", "amount": 5.0,
        "order_date": datetime.date(2024, 3, 9), "status": "completed", "order_year_month": "2024-03",
    }


def test_medians_do_not_depend_on_partitioning(spark, small_dir):
    from orderlens.sources import tables
    raw = tables.raw_orders(spark, small_dir)
    a = sorted(map(tuple, cleaning.clean_orders(raw).collect()), key=str)
    b = sorted(map(tuple, cleaning.clean_orders(raw.repartition(5)).collect()), key=str)
    assert a == b


def test_impute_plan_has_no_python_evaluation(spark, small_dir):
    from orderlens.sources import tables
    typed = cleaning.typed_orders(tables.raw_orders(spark, small_dir))
    plan = cleaning.impute_amounts(typed)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
