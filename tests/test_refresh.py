"""Tables kept up to date with landed files: any grouping, repeats, stops and hot keys give the same rows."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from orderlens.operators import cleaning
from orderlens.plans import ingest, refresh, store
from tests import helpers

ORDERS = "order_id,customer_id,product,amount,order_date,status"
CUSTOMERS = "customer_id,name,email,region,signup_date"
# Files made up for these tests: (file_id, lines).
FILES = [
    (1, [ORDERS, "o1,c1,pen,4,2025-01-02,pending", "o2,c1,pen,,2025-01-02,completed", "o3,c2,,7,2025-01-03,completed"]),
    (2, [CUSTOMERS, "c1,Ana,ana@x.pt,n/a,2024-05-01", "c9,Zoe,,West,2024-01-01"]),
    (3, [ORDERS, "o1,c1,pen,6,2025-01-05,completed", "o1,c1,pen,,,refunded", "o4,c3,cup,,2025-01-05,done", 'o5,"c,3",cup,1,2,3,4']),
    (4, [ORDERS, "o1,c1,pen,6,2025-01-05,completed", "o1,c1,pen,,,refunded", "o4,c3,cup,,2025-01-05,done", 'o5,"c,3",cup,1,2,3,4']),  # file 3 again
    (5, [CUSTOMERS, "c1,Ana B,,North,2024-05-01", "c1,Ana,,South,2023-01-01"]),
]
RAW_ORDERS = [("e1", "c1", "pen", "10", "2024-01-01", "done"), ("e2", "c1", "pen", None, "2024-01-01", "done"), ("e3", None, "cup", "oops", None, None)]
RAW_CUSTOMERS = [("c1", "Old Ana", None, "East", "2020-01-01"), ("c2", "Bo", None, "NA", None), (None, "Nobody", None, None, None)]


def landing(spark, ids):
    start = datetime.datetime(2025, 1, 1)
    files = [(i, f"{i}.csv", 1, start + datetime.timedelta(days=i)) for i, _ in FILES if i in ids]
    lines = [(i, n, line) for i, text in FILES if i in ids for n, line in enumerate(text, 1)]
    return (spark.createDataFrame(files, "file_id long, file_name string, byte_size long, received_at timestamp_ntz"),
            spark.createDataFrame(lines, "file_id long, line_no int, line string"))


def tables(spark):
    root = store.new_workspace(spark, "test-refresh")
    return root, refresh.CustomerTable(spark, f"{root}/customers", parts=4), refresh.OrderTable(spark, f"{root}/orders"), refresh.OrderStates(spark, f"{root}/states", parts=3)


@pytest.mark.parametrize("batches", [[{1, 2, 3, 4, 5}], [{3, 5}, {1, 2, 3}, {4, 1}]])
def test_batches_in_any_order_give_what_one_cleaning_gives(spark, batches):
    root, customers, orders, states = tables(spark)
    raw_orders, raw_customers = helpers.orders(spark, RAW_ORDERS), helpers.customers(spark, RAW_CUSTOMERS)
    for _ in range(2):  # the second time changes nothing
        customers.start(raw_customers)
        orders.start(raw_orders)
        for ids in batches:
            ingest.ingest_landed_files(spark, *landing(spark, ids), f"{root}/ingest")
            for table in (customers, orders, states):
                table.refresh(f"{root}/ingest")
    landed = ingest.read_store(spark, f"{root}/ingest", ingest.ORDERS)
    assert landed.count() == 6
    everything = raw_orders.unionByName(landed.select(*raw_orders.columns))
    assert Counter(orders.read().collect()) == Counter(cleaning.clean_orders(everything).collect())
    counted = cleaning.typed_orders(everything).groupBy("product", "amount").count()
    assert Counter(orders.counts().collect()) == Counter(counted.collect())
    everyone = raw_customers.unionByName(ingest.read_store(spark, f"{root}/ingest", ingest.CUSTOMERS).select(*raw_customers.columns))
    assert Counter(customers.read().collect()) == Counter(cleaning.clean_customers(everyone).collect())
    assert {r.region for r in customers.read().where("customer_id = 'c1'").collect()} == {"Unknown"}  # Ana sorts before Ana B
    found = {r.order_id: (r.status, r.amount, r.previous_status, r.times_sent, r.line_no) for r in states.read().collect()}
    assert found == {"o1": ("refunded", None, "completed", 3, 3), "o2": ("completed", None, None, 1, 3), "o3": ("completed", 7.0, None, 1, 4),
                     "o4": ("completed", None, None, 1, 4)}


def test_a_merge_leaves_untouched_parts_where_they_are_and_a_stopped_one_is_repeated(spark):
    _, customers, _, _ = tables(spark)
    customers.start(helpers.customers(spark, [(f"c{n}", "Ana", None, "West", None) for n in range(40)]))
    before = customers.table.places()
    new = cleaning.customers_before_dedup(helpers.customers(spark, [("c7", "Bea", None, "East", "2024-01-01")]))
    # A merge that stopped before its commit leaves files behind that nobody reads.
    store.write_table(new, customers.table.root, "1", "rows")
    assert customers.table.places() == before
    customers.table.merge(new, "1")
    after = customers.table.places()
    assert len(before) == 4 and sum(before[p] != after[p] for p in before) == 1
    assert customers.read().count() == 40 and customers.read().where("customer_id = 'c7'").first().name == "Bea"


def test_an_order_sent_very_often_keeps_its_last_rows_and_its_count(spark):
    rows = spark.range(30_000).selectExpr(
        "'o1' as order_id", "timestamp_ntz'2025-01-01' as received_at", "id as file_id", "1 as line_no", "null as customer_id", "null as product",
        "double(id) as amount", "null as order_date", "'pending' as status", "1L as times")
    last = refresh.last_two_rows(rows)
    assert sorted((r.file_id, r.times) for r in last.collect()) == [(29_998, 1), (29_999, 29_999)]
    assert sorted((r.file_id, r.times) for r in refresh.last_two_rows(last).collect()) == [(29_998, 1), (29_999, 29_999)]


def test_reports_list_changed_and_unchanged_rows(spark):
    root, customers, orders, _ = tables(spark)
    customers.start(helpers.customers(spark, RAW_CUSTOMERS))
    orders.start(helpers.orders(spark, RAW_ORDERS))
    catalogue = helpers.products(spark, [("p1", "pen", "Desk", 1.0), ("p2", "cup", "Kitchen", 2.0)])
    before = refresh.publish_reports(spark, customers, orders, catalogue, f"{root}/reports")
    assert refresh.publish_reports(spark, customers, orders, catalogue, f"{root}/reports") == before
    ingest.ingest_landed_files(spark, *landing(spark, {3}), f"{root}/ingest")
    customers.refresh(f"{root}/ingest")
    orders.refresh(f"{root}/ingest")
    after = refresh.publish_reports(spark, customers, orders, catalogue, f"{root}/reports")
    changes = {(r.report, r.report_key): (r.revenue_before, r.revenue_after) for r in refresh.report_changes(spark, f"{root}/reports", before, after).collect()}
    # The missing pen amount was 10 and is now 8, the middle of 6 and 10; cups have no amount of their own.
    assert changes["monthly_revenue", "2024-01"] == (20.0, 18.0)
    assert changes["category_performance", "Desk"] == (20.0, 24.0)
    assert changes["category_performance", "Kitchen"] == (None, 8.0)
