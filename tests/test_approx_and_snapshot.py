"""Queries without reference SQL, checked against brute force or round trips."""

from __future__ import annotations

import json

from orderlens import queries
from orderlens.operators import approx, cleaning
from orderlens.sources import tables


def test_approx_medians_stay_within_the_rank_bound(spark, small_dir):
    typed = cleaning.typed_orders(tables.raw_orders(spark, small_dir))
    rows = typed.select("order_id", "product", "amount").collect()
    filled = approx.impute_amounts_approx(typed).collect()
    by_product: dict[str, list[float]] = {}
    for r in rows:
        if r.product is not None and r.amount is not None:
            by_product.setdefault(r.product, []).append(r.amount)
    fill_of = {p: sorted(vals) for p, vals in by_product.items()}
    assert len(filled) == len(rows)
    # Every filled per-product value is a value of that product near its middle rank.
    out = {(r.order_id, r.product): r.amount for r in filled}
    for r in rows:
        if r.amount is None and r.product in fill_of:
            vals = fill_of[r.product]
            got = out[(r.order_id, r.product)]
            assert got in vals
            n = len(vals)
            lo = vals.index(got)
            hi = n - 1 - vals[::-1].index(got)
            assert lo - 0.01 * n <= n / 2 <= hi + 1 + 0.01 * n


def test_approx_regional_counts_are_exact_below_a_thousand(spark, small_dir):
    approx_rows = {r.region: r for r in queries.approx_regional_customers(spark, small_dir).collect()}
    exact_rows = {r.region: r for r in queries.regional_analysis(spark, small_dir).collect()}
    assert approx_rows.keys() == exact_rows.keys()
    for region, exact in exact_rows.items():
        got = approx_rows[region]
        assert got.num_orders == exact.num_orders
        assert abs(got.total_revenue - exact.total_revenue) < 1e-6
        if exact.num_customers < 1000:
            assert got.num_customers == exact.num_customers
        else:
            assert abs(got.num_customers - exact.num_customers) <= 0.05 * exact.num_customers


def test_dashboard_snapshot_records_round_trip_to_the_reports(spark, small_dir):
    snapshot = queries.dashboard_snapshot(spark, small_dir).collect()
    reports = {
        "monthly_revenue": queries.monthly_revenue(spark, small_dir),
        "category_performance": queries.category_performance(spark, small_dir),
        "regional_analysis": queries.regional_analysis(spark, small_dir),
        "top_customers": queries.top_customers(spark, small_dir),
    }
    for name, df in reports.items():
        records = [json.loads(r.record) for r in snapshot if r.report == name]
        expected = [r.asDict() for r in df.collect()]
        key = lambda d: json.dumps({k: (round(v, 6) if isinstance(v, float) else v) for k, v in d.items()},
                                   sort_keys=True, default=str)
        assert sorted(map(key, records)) == sorted(map(key, expected)), name
        assert all(set(rec) == set(df.columns) for rec in records)
