"""Raw extracts that arrive as CSV files; all records are made up for these tests."""

from __future__ import annotations

import pytest

from orderlens.plans import jobs, store
from orderlens.sources import tables

CUSTOMERS = 'region,email,name,customer_id,signup_date\nNorth,a@b.example,"Ann ""Q""\nLee, Jr",C1,2024-01-05\n,,Bo,C2,\n'
ORDERS = "status,order_id,customer_id,product,order_date,amount\ncompleted,O1,C1,Lamp,2024-02-01,12.5\ndone,O2,C2,NA,2024-02-02,3\n"
PRODUCTS = "product_name,product_id,unit_price,category\nLamp,P1,9.5,Home\nNA,P2,1,Other\n"


@pytest.fixture
def files(tmp_path):
    texts = {"customers": CUSTOMERS, "orders": ORDERS, "products": PRODUCTS}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return {name: str(tmp_path / f"{name}.csv") for name in texts}


def test_columns_follow_the_header_and_fields_span_lines(spark, files):
    rows = tables.read_raw_customers_csv(spark, files["customers"]).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [
        ("C1", 'Ann "Q"\nLee, Jr', "a@b.example", "North", "2024-01-05"), ("C2", "Bo", None, None, None),
    ]


def test_extracts_reach_the_reports(spark, files, tmp_path):
    root = str(tmp_path / "out")
    run = jobs.csv_extracts_job(spark, files["customers"], files["orders"], files["products"], root)
    rows = {r.order_id: r for r in jobs.enriched_orders(spark, root, run).collect()}
    assert (rows["O1"].category, rows["O1"].unit_price, rows["O1"].region) == ("Home", 9.5, "North")
    assert (rows["O2"].product_id, rows["O2"].region) == (None, "Unknown")
    # An order without a product takes the median of all amounts, here the other order's.
    assert jobs.report_lookup(spark, root, "monthly_revenue").first().total_revenue == 25.0


@pytest.mark.parametrize("text", ["", PRODUCTS.splitlines()[0] + "\n"])
def test_an_empty_extract_fails_before_writing(spark, files, tmp_path, text):
    (tmp_path / "products.csv").write_text(text)
    root = str(tmp_path / "out")
    with pytest.raises(ValueError):
        jobs.csv_extracts_job(spark, files["customers"], files["orders"], files["products"], root)
    assert not store.exists(spark, root)
