"""Small helpers for building test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = "order_id string, customer_id string, product string, amount string, order_date string, status string"
CUSTOMER_SCHEMA = "customer_id string, name string, email string, region string, signup_date string"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, unit_price double"


def one_column(spark: SparkSession, values: list) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "value string")


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)
