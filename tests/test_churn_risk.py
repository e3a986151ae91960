"""Churn risk on small made-up orders and, on the test tables, against plainer guesses."""

from __future__ import annotations

import datetime

import duckdb
import pytest

from orderlens import queries
from orderlens.operators.churn_risk import churn_risk
from orderlens.reference_sql import ORDERS_TYPED_CTE

# For every buyer: completed orders before the cutoff, whether the buyer churned, and the same as seen 90 days earlier.
BUYERS_SQL = f"""
WITH {ORDERS_TYPED_CTE},
cut AS (SELECT CAST(max(order_date) - INTERVAL 90 DAY AS DATE) AS d, CAST(max(order_date) - INTERVAL 180 DAY AS DATE) AS e FROM orders_typed)
SELECT customer_id, count(*) FILTER (WHERE order_date < d) AS orders, count(*) FILTER (WHERE order_date >= d) = 0 AS churned,
       count(*) FILTER (WHERE order_date < e) AS orders_earlier, count(*) FILTER (WHERE order_date >= e AND order_date < d) = 0 AS churned_earlier
FROM orders_typed, cut WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id HAVING orders > 0"""


def orders(spark, rows):
    day = lambda text: None if text is None else datetime.date.fromisoformat(text)
    return spark.createDataFrame([(c, day(d), s) for c, d, s in rows], "customer_id string, order_date date, status string")


def test_only_buyers_before_the_cutoff_are_scored(spark):
    found = churn_risk(orders(spark, [
        ("a", "2024-01-01", "completed"), ("a", "2024-03-31", "completed"), ("b", "2024-01-05", "completed"), ("b", "2024-06-29", "pending"),
        ("c", "2024-03-31", "completed"), (None, "2024-01-01", "completed"), ("d", None, "completed"), ("e", "2024-01-01", "refunded")]))
    assert sorted((r.customer_id, r.churned) for r in found.collect()) == [("a", False), ("b", True)]  # the cutoff is 2024-03-31
    assert all(0 <= r.churn_risk <= 1 for r in found.collect())


def test_orders_from_the_cutoff_on_do_not_change_the_risk(spark):
    past = [(f"c{i}", f"2023-{1 + (i * k) % 12:02}-10", "completed") for i in range(1, 30) for k in range(1, 2 + i % 4)]
    last = [("z", "2024-03-30", "completed")]
    risks = lambda rows: {r.customer_id: r.churn_risk for r in churn_risk(orders(spark, rows)).collect()}
    assert risks(past + last) == pytest.approx(risks(past + last + [(f"c{i}", "2024-02-01", "completed") for i in range(1, 30, 2)]))


def test_without_earlier_buyers_the_risk_is_even(spark):
    assert churn_risk(orders(spark, [])).collect() == []
    found = churn_risk(orders(spark, [("a", "2024-03-30", "completed"), ("b", "2024-06-29", "completed")])).collect()
    assert [tuple(r) for r in found] == [("a", 0.5, True)]


def ranking(scores, churned):
    """Chance that a churned buyer scores above another one, equal scores counting half."""
    order = sorted(range(len(scores)), key=scores.__getitem__)
    ranks, at = [0.0] * len(scores), 0
    while at < len(order):
        end = at
        while end < len(order) and scores[order[end]] == scores[order[at]]:
            end += 1
        for i in order[at:end]:
            ranks[i] = (at + end + 1) / 2
        at = end
    n = sum(churned)
    return (sum(r for r, c in zip(ranks, churned) if c) - n * (n + 1) / 2) / (n * (len(churned) - n))


def test_risk_beats_plainer_guesses(spark, data_root):
    folder = f"{data_root}/sf0.1"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders_raw AS SELECT * FROM read_parquet('{folder}/orders_raw.parquet')")
    known = {row[0]: row[1:] for row in con.execute(BUYERS_SQL).fetchall()}
    found = {r.customer_id: (r.churn_risk, r.churned) for r in queries.churn_risk(spark, folder).collect()}
    assert {c: churned for c, (_, churned) in found.items()} == {c: row[1] for c, row in known.items()}
    risk, churned = zip(*(found[c] for c in known))
    assert ranking(risk, churned) >= ranking([-row[0] for row in known.values()], churned) - 0.02
    earlier = [row[3] for row in known.values() if row[2]]
    share = sum(earlier) / len(earlier)
    error = lambda guesses: sum((g - c) ** 2 for g, c in zip(guesses, churned)) / len(churned)
    assert error(risk) <= error([share] * len(churned)) + 0.01
