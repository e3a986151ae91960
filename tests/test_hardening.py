"""Values and file orders that once broke totals, parsing or re-delivery checks; all input is made up here."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from orderlens import functions as fx
from orderlens.functions.csv_fields import split_csv_line, strip_carriage_return
from orderlens.functions.money import merged_money, money_parts, money_sum, money_value
from orderlens.operators import medians
from orderlens.plans import ingest, store


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


@pytest.mark.parametrize("values", [[1e33, 5.0], [9e31] * 20, [1e-9, 2e-9], [0.1] * 10, [None], [-1e20, 1e20, 3.25]])
def test_money_totals_lose_nothing(spark, values):
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(values)], "v double, batch int")
    expected = sum(v for v in values if v is not None)
    for parts in (1, 7):
        assert df.repartition(parts).agg(money_sum("v")).first()[0] == pytest.approx(expected, rel=1e-12)
    merged = df.groupBy("batch").agg(money_parts("v").alias("m")).agg(merged_money("m").alias("m"))
    assert merged.select(money_value("m")).first()[0] == pytest.approx(expected, rel=1e-12)


def test_csv_fields_of_any_length_and_text_after_quotes(spark):
    long = "a,b" * 40_000
    assert one(spark, f'1,"{long}",2', split_csv_line) == ["1", long, "2"]
    assert one(spark, '"ab"cd,"x""y",,"open', split_csv_line) == ["abcd", 'x"y', "", '"open']
    assert one(spark, "a\r\r", strip_carriage_return) == "a\r"


@pytest.mark.parametrize("text,number", [("12.5\n", None), ("5\r", None), ("1e400", None), ("1e-400", 0.0), ("-7.25", -7.25)])
def test_amounts(spark, text, number):
    assert one(spark, text, fx.parse_amount) == number


def test_email_tokens_in_any_case_and_year_zero(spark):
    assert [one(spark, t, fx.normalize_email) for t in ("na", "NONE", " Nan ", "Kim@Shop.example")] == [None, None, None, "kim@shop.example"]
    assert one(spark, "0000-05-01", fx.parse_date) is None


def test_median_buckets_of_tiny_amounts(spark):
    rows = spark.createDataFrame([(1e-322, 1), (5e-310, 1), (2.0, 1)], f"{medians.VALUE} double, {medians.COUNT} long")
    assert medians.with_buckets(rows).count() == 3 and medians.with_buckets(rows).collect()


def test_median_buckets_are_far_fewer_than_amounts(spark):
    amounts = spark.range(1, 100_000).select((F.col("id") / 100).alias("amount"), (F.col("id") % 3).cast("string").alias("product"))
    counts = medians.value_histogram(amounts, "amount", ["product"])
    assert counts.select(*medians.BUCKET).distinct().count() < 500
    assert medians.exact_median(amounts, "amount").first()[0] == 500.0
    by_product, overall = medians.group_and_global_medians(counts, "product", False)
    assert overall.first()[0] == 500.0
    assert {row["product"]: row["group_median"] for row in by_product.collect()} == {"0": 500.01, "1": 499.99, "2": 500.0}


def test_published_tables_are_compressed_tightly(spark, tmp_path):
    path = store.write_table(spark.range(5), str(tmp_path), "1", "numbers")
    assert [name for name in os.listdir(path) if name.endswith(".parquet")] == [name for name in os.listdir(path) if name.endswith(".zstd.parquet")] != []
    assert store.read_table(spark, str(tmp_path), "1", "numbers").count() == 5


@pytest.mark.parametrize("order", [[1, 2], [2, 1], [(1, 2)]])
def test_redelivery_in_any_order_of_ingest(spark, tmp_path, order):
    header = "order_id,customer_id,product,amount,order_date,status"
    files = {i: (i, f"inbound/orders/{i}.csv", 90, datetime.datetime(2025, 1, i)) for i in (1, 2)}
    root = str(tmp_path / "store")
    for step in order:
        ids = step if isinstance(step, tuple) else (step,)
        landed = spark.createDataFrame([files[i] for i in ids], "file_id long, file_name string, byte_size long, received_at timestamp_ntz")
        lines = spark.createDataFrame([(i, n, t) for i in ids for n, t in enumerate([header, "O1,C1,Lamp,5,2025-01-01,done", "O2,C1,Lamp,6,2025-01-01,done"], 1)], "file_id long, line_no int, line string")
        ingest.ingest_landed_files(spark, landed, lines, root)
    assert sorted(r.order_id for r in ingest.read_store(spark, root, ingest.ORDERS).collect()) == ["O1", "O2"]
    assert store.committed_runs(spark, root)
