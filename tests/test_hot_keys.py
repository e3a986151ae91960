"""Joins where one customer or product has most of the orders, against plain nested loops."""

from __future__ import annotations

import pytest

from orderlens.operators import enrich, quality

CUSTOMERS = "customer_id string, name string, email string, region string, signup_date date, is_valid_email boolean"


@pytest.fixture(scope="module")
def orders(spark):
    """600 orders: half of customer 'big' and product 'tea', some without either, the rest all different."""
    rows = [(str(i), "big" if i % 2 else None if i % 10 == 0 else f"c{i}", "tea" if i % 2 else None if i % 6 == 0 else f"p{i}") for i in range(600)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, product string").repartition(5)


def customers(spark, *ids):
    return spark.createDataFrame([(i, f"name of {i}", None, "East", None, False) for i in ids], CUSTOMERS)


def products(spark, *names):
    return spark.createDataFrame([(str(i), name, "drinks", 1.0) for i, name in enumerate(names)],
                                 "product_id string, product_name string, category string, unit_price double")


def pairs(left, right, key):
    """Every left row with the number or name of each right row of its key, or with None."""
    out = []
    for row in left.collect():
        out += [(row.order_id, value) for other, value in right if other == row[key]] or [(row.order_id, None)]
    return sorted(out, key=str)


def test_hot_keys_are_those_with_a_large_share(spark, orders):
    found = spark.range(1).select(enrich.hot_keys(orders, "customer_id", share=0.25)).first()[0]
    assert [key for key in found if key is not None] == ["big"]
    assert not spark.range(1).select(enrich.hot_keys(orders.limit(0), "customer_id")).first()[0]


@pytest.mark.parametrize("ids", [["big", "c2", "c4", None], ["c2"], []])
def test_orders_of_a_hot_customer_find_them_once(spark, orders, ids):
    found = enrich.join_customers(orders, customers(spark, *ids))
    assert sorted(((r.order_id, r.name) for r in found.collect()), key=str) == pairs(orders, [(i, f"name of {i}") for i in ids], "customer_id")


@pytest.mark.parametrize("names", [["tea", "tea", "p2", "p4", None], ["p2"], []])
@pytest.mark.parametrize("broadcast", [True, False])
def test_orders_of_a_hot_product_find_every_listing(spark, orders, names, broadcast):
    found = enrich.join_products(orders, products(spark, *names), broadcast_catalogue=broadcast)
    expected = pairs(orders, [(name, str(i)) for i, name in enumerate(names)], "product")
    assert sorted(((r.order_id, r.product_id) for r in found.collect()), key=str) == expected


def test_a_hot_key_is_dealt_over_many_tasks(spark, orders):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = enrich.join_customers(orders, customers(spark, "big"))
        in_tasks = [sum(1 for r in part if r.customer_id == "big") for part in found.rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(in_tasks) == 300 and max(in_tasks) < 100


def test_unmatched_orders_are_counted_with_repeats(spark, orders):
    count = lambda ids, names: tuple(quality.unmatched_audit(orders, customers(spark, *ids), products(spark, *names)).first())
    assert count(["c2"], ["tea", "tea"]) == (599, 300)
    assert count(["big", None], [None]) == (240, 500)
    assert count([], []) == (600, 600)
