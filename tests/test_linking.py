"""Linked customer ids, repaired product names and products bought together on small made-up tables."""

from __future__ import annotations

import pytest

from orderlens.operators import buyers, linking

PRODUCTS = "product_id string, product_name string, category string, unit_price double"


def catalogue(spark, *names):
    return spark.createDataFrame([(str(i), name, None, 1.0) for i, name in enumerate(names)], PRODUCTS)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_ids_are_linked_through_chains_of_addresses(spark):
    table = [("c", "x@a.b"), ("b", "x@a.b"), ("b", "y@a.b"), ("a", "y@a.b"), ("a", "y@a.b"), ("a ", None),
             ("d", "not an address"), ("e", "not an address"), ("f", "half.@"), ("g", "half.@"), (None, "x@a.b"), (None, "z@a.b"), ("h", "z@a.b")]
    found = linking.linked_customers(spark.createDataFrame(table, "customer_id string, email string"))
    assert rows(found) == sorted([("a", "a", 3), ("b", "a", 3), ("c", "a", 3), *((i, i, 1) for i in ("a ", "d", "e", "f", "g", "h"))], key=str)


def test_an_address_that_most_ids_share_makes_one_group(spark):
    table = [(f"{i:03}", "shared@a.b" if i % 3 else f"own{i}@a.b") for i in range(300)]
    found = rows(linking.linked_customers(spark.createDataFrame(table, "customer_id string, email string")))
    assert found == [(i, "001" if int(i) % 3 else i, 200 if int(i) % 3 else 1) for i, _ in table]


def test_no_customers_give_no_groups(spark):
    assert rows(linking.linked_customers(spark.createDataFrame([], "customer_id string, email string"))) == []


ORDERS = [("Tea", "completed", 1.0), (" tea ", "completed", 2.0), (" tea ", "pending", 4.0), ("Café", "refunded", 8.0),
          ("xyz", "completed", None), (None, "completed", 16.0)]


@pytest.mark.parametrize("together", [1, 1_000])
def test_unmatched_texts_get_the_nearest_name(spark, monkeypatch, together):
    monkeypatch.setattr(linking, "NAMES_TOGETHER", together)
    orders = spark.createDataFrame(ORDERS, "product string, status string, amount double")
    found = linking.product_name_repairs(orders, catalogue(spark, "Tea", "Tea", "Cafe", "abc", "Abd", None))
    assert rows(found) == sorted([(" tea ", 2, 2.0, "Tea", 0), ("Café", 1, 0.0, "Cafe", 1), ("xyz", 1, 0.0, "Abd", 3)], key=str)


def test_an_empty_catalogue_suggests_nothing(spark):
    orders = spark.createDataFrame(ORDERS[:1], "product string, status string, amount double")
    assert rows(linking.product_name_repairs(orders, catalogue(spark))) == [("Tea", 1, 1.0, None, None)]


def test_products_are_ranked_by_shared_buyers(spark):
    bought = [("a", "tea"), ("a", "tea"), ("a", "milk"), ("a", "cup"), ("b", "tea"), ("b", "milk"), ("c", "tea"), ("d", "salt"),
              (None, "tea"), (None, "salt"), ("a", "unlisted"), ("a", None)]
    completed = spark.createDataFrame(bought, "customer_id string, product string")
    products = catalogue(spark, "tea", "tea", "milk", "cup", "salt", None)
    assert rows(buyers.bought_together(completed, products)) == [
        ("cup", 1, "milk", 1, 1.0), ("cup", 2, "tea", 1, 1.0), ("milk", 1, "tea", 2, 1.0), ("milk", 2, "cup", 1, 0.5),
        ("tea", 1, "milk", 2, 2 / 3), ("tea", 2, "cup", 1, 1 / 3)]
    assert len(rows(buyers.bought_together(completed, products, k=1))) == 3
    assert rows(buyers.bought_together(completed.limit(0), products)) == []
