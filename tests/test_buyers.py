"""Cohorts, past regions and rolling buyer counts on small tables, and estimates against exact counts."""

from __future__ import annotations

import datetime

import pytest

from orderlens import queries, reference_sql
from orderlens.operators import buyers
from tests.conftest import duck_rows

COMPLETED = ("order_id string, customer_id string, product string, amount double, order_date date, order_year_month string, "
             "name string, region string, category string")


def completed(spark, rows):
    """Rows of (customer_id, day, amount, region, category)."""
    days = [None if day is None else datetime.date.fromisoformat(day) for _, day, *_ in rows]
    return spark.createDataFrame(
        [(str(i), customer, "p", amount, day, day and f"{day:%Y-%m}", "n", region, category)
         for i, ((customer, _, amount, region, category), day) in enumerate(zip(rows, days))], COMPLETED)


def tuples(df):
    return [tuple(row) for row in df.collect()]


def test_cohorts_follow_customers_from_their_first_month(spark):
    rows = [("a", "2023-11-05", 1.0, "N", "x"), ("a", "2024-01-05", 2.0, "N", "x"), ("a", "2024-01-05", 2.0, "N", "x"),
            ("b", "2023-11-30", 4.0, "N", "x"), ("c", "2024-01-01", None, "N", "x"), (None, "2024-01-01", 9.0, "N", "x"), ("b", None, 9.0, "N", "x")]
    assert tuples(buyers.cohort_retention(completed(spark, rows))) == [
        ("2023-11", "2023-11", 0, 2, 2, 1.0, 5.0), ("2023-11", "2024-01", 2, 2, 1, 0.5, 4.0), ("2024-01", "2024-01", 0, 1, 1, 1.0, 0.0)]


def test_an_order_counts_for_the_region_of_its_day(spark):
    day = datetime.date.fromisoformat
    customers = spark.createDataFrame(
        [("a", "n", None, "East", day("2022-01-10")), ("a", "m", None, "West", day("2023-01-10")), ("a", None, None, "Lost", day("2023-01-10")),
         ("a", "z", None, "Undated", None), (None, "z", None, "North", day("2022-01-01")), ("b", "z", None, "South", None)],
        "customer_id string, name string, email string, region string, signup_date date")
    history = buyers.region_history(customers)
    assert sorted(tuples(history.where("customer_id = 'a'"))) == [
        ("a", "East", day("2022-01-10"), day("2023-01-10")), ("a", "West", day("2023-01-10"), None)]
    rows = [("a", "2021-05-01", 1.0, "West", "x"),  # before the first record
            ("a", "2023-01-09", 2.0, "West", "x"), ("a", "2023-01-10", 4.0, "West", "x"), ("a", None, 8.0, "West", "x"),
            (None, "2024-01-01", 16.0, "Here", "x"), ("b", "2024-01-01", 32.0, "South", "x"), ("c", "2024-01-01", 64.0, None, "x")]
    assert tuples(buyers.revenue_by_past_region(completed(spark, rows), history)) == [
        ("East", "West", 2, 3.0), ("North", "Here", 1, 16.0), ("South", "South", 1, 32.0), ("West", "West", 2, 12.0)]


def test_a_buyer_counts_once_in_a_window_and_leaves_it_after_its_months(spark):
    rows = [("a", "2022-12-31", 1.0, "N", "x"), ("a", "2023-02-01", 1.0, "S", None), ("b", "2023-02-01", 1.0, None, "x"),
            (None, "2023-11-01", 1.0, "N", "x"), (None, "2025-01-01", 1.0, "N", "x"), ("a", None, 1.0, "N", "x")]
    table = completed(spark, rows)
    expected = [
        ("2022-12", "all", None, 1), ("2022-12", "category", "x", 1), ("2022-12", "region", "N", 1),
        ("2023-02", "all", None, 2), ("2023-02", "category", "x", 2), ("2023-02", "region", "N", 1), ("2023-02", "region", "S", 1),
        ("2023-11", "all", None, 2), ("2023-11", "category", "x", 2), ("2023-11", "region", "N", 1), ("2023-11", "region", "S", 1),
        ("2025-01", "all", None, 0)]
    summaries = buyers.buyer_summaries(table)
    assert tuples(buyers.rolling_buyers(summaries)) == expected
    in_parts = summaries.unionByName(buyers.buyer_summaries(table.where("customer_id = 'a'")))
    assert tuples(buyers.rolling_buyers(in_parts)) == expected
    assert tuples(buyers.rolling_buyers(summaries, months=2).where("order_year_month = '2023-02' and scope = 'region'")) == [("2023-02", "region", "S", 1)]


@pytest.mark.parametrize("report", [buyers.cohort_retention, lambda rows: buyers.rolling_buyers(buyers.buyer_summaries(rows))])
def test_no_orders_give_no_rows(spark, report):
    assert tuples(report(completed(spark, []))) == []


def test_rolling_estimates_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {row[:3]: row[3] for row in duck_rows(reference_sql.EXACT_ROLLING_BUYERS_SQL, folder)[1]}
    found = {row[:3]: row[3] for row in tuples(queries.rolling_year_buyers(spark, folder))}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())
