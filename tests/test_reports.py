"""Joins, reports and churn on small hand-made tables."""

from __future__ import annotations

import datetime

from orderlens.operators import churn, cleaning, dashboard, enrich, quality, reports
from tests.helpers import customers, orders, products


def _tables(spark):
    cust = cleaning.clean_customers(customers(spark, [
        ("C1", "Ann", "ann@x.io", "North", "2020-01-01"),
        ("C2", "Bo", "bo@x.io", None, "2020-01-01"),
        ("C3", None, None, "South", "2020-01-01"),
    ]))
    cat = products(spark, [
        ("P1", "Lamp", "Home", 10.0),
        ("P2", "Desk", "Office", 50.0),
        ("P3", "Desk", "Office", 55.0),
        ("P4", "Chair ", "Office", 20.0),
    ])
    raw = orders(spark, [
        ("o1", "C1", "Lamp", "10", "2024-12-31", "cancelled"),
        ("o2", "C1", "Lamp", "20", "2024-10-02", "done"),
        ("o3", "C2", "Lamp", "30", "2024-10-01", "done"),
        ("o4", "C2", "Desk", "40", "2024-09-01", "done"),
        ("o5", None, "Lamp", "50", "2024-09-01", "done"),
        ("o6", "C9", "Lamp", "60", "junk", "done"),
        ("o7", "C3", "Chair", "70", "2024-09-01", "done"),
        (None, "C1", "Lamp", "80", "2024-09-02", "done"),
        ("o9", "C1", "Lamp", "90", "2024-09-03", "refund"),
    ])
    return cleaning.clean_orders(raw), cust, cat


def test_repeated_catalogue_name_doubles_rows(spark):
    o, c, p = _tables(spark)
    enriched = enrich.enrich_orders(o, c, p)
    assert enriched.where("order_id = 'o4'").count() == 2
    assert enriched.count() == o.count() + 1


def test_reports_drop_null_keys_differently(spark):
    o, c, p = _tables(spark)
    done = enrich.completed_orders(enrich.enrich_orders(o, c, p))
    monthly = {r.order_year_month: r.total_revenue for r in reports.monthly_revenue(done).collect()}
    assert monthly == {"2024-10": 50.0, "2024-09": 40.0 * 2 + 50.0 + 70.0 + 80.0}
    category = {r.category: (r.total_revenue, r.num_orders) for r in reports.category_performance(done).collect()}
    assert category == {"Home": (20 + 30 + 50 + 60 + 80.0, 5), "Office": (80.0, 2)}
    regional = {r.region: r for r in reports.regional_analysis(done).collect()}
    assert set(regional) == {"North", "Unknown", "South"}
    assert regional["North"].num_orders == 1 and regional["North"].total_revenue == 100.0
    assert regional["Unknown"].num_customers == 1 and regional["Unknown"].num_orders == 3
    spend = {r.customer_id: r.total_spend for r in reports.customer_spend(done).collect()}
    assert spend == {"C1": 100.0, "C2": 110.0}


def test_churn_cutoff_is_inclusive_and_uses_all_statuses(spark):
    o, c, p = _tables(spark)
    done = enrich.completed_orders(enrich.enrich_orders(o, c, p))
    cutoff = reports.churn_cutoff(o)
    (row,) = cutoff.collect()
    assert row.latest_date == datetime.date(2024, 12, 31) and row.cutoff_date == datetime.date(2024, 10, 2)
    active = {r.customer_id for r in reports.active_customers(done, cutoff).collect()}
    assert active == {"C1"}
    top = reports.top_customers(reports.customer_spend(done), reports.active_customers(done, cutoff))
    assert [(r.customer_id, r.churned) for r in top.collect()] == [("C2", True), ("C1", False)]
    flags = {r.customer_id: r.churned for r in churn.churn_flags_all_customers(c, done, cutoff).collect()}
    assert flags == {"C1": False, "C2": True, "C3": True}


def test_no_dated_order_means_everyone_churned(spark):
    raw = orders(spark, [("o1", "C1", "Lamp", "1", "junk", "done")])
    o = cleaning.clean_orders(raw)
    c = cleaning.clean_customers(customers(spark, [("C1", "Ann", None, None, None)]))
    done = enrich.completed_orders(enrich.enrich_orders(o, c, products(spark, [])))
    cutoff = reports.churn_cutoff(o)
    assert reports.active_customers(done, cutoff).count() == 0
    assert [r.churned for r in churn.churn_flags_all_customers(c, done, cutoff).collect()] == [True]


def test_unmatched_audit_and_rows_agree(spark):
    o, c, p = _tables(spark)
    (audit,) = quality.unmatched_audit(o, c, p).collect()
    rows = quality.unmatched_order_rows(enrich.enrich_orders(o, c, p))
    assert audit.missing_customers == rows.where("missing_customer").count() == 3
    assert audit.missing_products == rows.where("missing_product").count() == 1


def test_reconciliation_laws(spark):
    o, c, p = _tables(spark)
    done = enrich.completed_orders(enrich.enrich_orders(o, c, p))
    rec = {r.report: r for r in quality.report_totals_reconciliation(done).collect()}
    total = rec["all"]
    for r in rec.values():
        assert r.covered_rows + r.lost_rows == total.covered_rows
        assert abs(r.covered_revenue + r.lost_revenue - total.covered_revenue) < 1e-9


def test_dashboard_queries(spark):
    o, c, p = _tables(spark)
    done = enrich.completed_orders(enrich.enrich_orders(o, c, p))
    monthly = reports.monthly_revenue(done)
    assert [r.order_year_month for r in dashboard.revenue_range(monthly, "2024-09-15", None).collect()] == ["2024-10"]
    assert dashboard.revenue_range(monthly, "2024-10", "2024-09").count() == 0
    assert dashboard.revenue_range(monthly, None, "2024").count() == 0
    assert dashboard.revenue_range(monthly, "", "").count() == 2
    (bounds,) = dashboard.month_bounds(monthly).collect()
    assert (bounds.min_month, bounds.max_month) == ("2024-09", "2024-10")
    (empty,) = dashboard.month_bounds(monthly.limit(0)).collect()
    assert (empty.min_month, empty.max_month) == ("", "")
    (kpi,) = dashboard.kpi_totals(monthly.limit(0), reports.regional_analysis(done).limit(0),
                                  reports.category_performance(done).limit(0)).collect()
    assert tuple(kpi) == (0.0, 0, 0, 0)


def test_search_and_sort_the_leaderboard(spark):
    top = spark.createDataFrame([
        ("C1", "Ana % Lima", "West", 300.0, False),
        ("C2", "bob", "east", 200.0, True),
        ("C3", "Cy", "East", 200.0, False),
    ], "customer_id string, name string, region string, total_spend double, churned boolean")
    assert [r.customer_id for r in dashboard.customer_search(top, "%").collect()] == ["C1"]
    assert [r.customer_id for r in dashboard.customer_search(top, "B").collect()] == ["C2"]
    assert dashboard.customer_search(top, "").count() == 3
    assert dashboard.customer_search(top, " bob").count() == 0
    by_region = dashboard.leaderboard_sort(top, "region", "asc").collect()
    assert [(r.position, r.customer_id) for r in by_region] == [(1, "C2"), (2, "C3"), (3, "C1")]
    by_spend = dashboard.leaderboard_sort(top, "total_spend").collect()
    assert [r.customer_id for r in by_spend] == ["C1", "C2", "C3"]
    by_churn = dashboard.leaderboard_sort(top, "churned", "desc").collect()
    assert [r.customer_id for r in by_churn] == ["C2", "C1", "C3"]


def test_json_records_keep_nulls(spark):
    import json
    df = spark.createDataFrame([("C1", None, 1.5, True)], "customer_id string, name string, total_spend double, churned boolean")
    (rec,) = dashboard.json_records(df).collect()
    assert json.loads(rec.record) == {"customer_id": "C1", "name": None, "total_spend": 1.5, "churned": True}


def test_report_schemas_match_declared_types(spark):
    from orderlens import schemas
    o, c, p = _tables(spark)
    done = enrich.completed_orders(enrich.enrich_orders(o, c, p))
    active = reports.active_customers(done, reports.churn_cutoff(o))
    built = {
        "monthly_revenue": reports.monthly_revenue(done),
        "top_customers": reports.top_customers(reports.customer_spend(done), active),
        "category_performance": reports.category_performance(done),
        "regional_analysis": reports.regional_analysis(done),
    }
    for name, df in built.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in schemas.REPORTS[name].fields
        ], name
    assert [f.dataType for f in o.schema.fields] == [f.dataType for f in schemas.CLEAN_ORDERS.fields]
    assert [f.dataType for f in c.schema.fields] == [f.dataType for f in schemas.CLEAN_CUSTOMERS.fields]
