"""Reading the source tables and raw CSV extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import CUSTOMER_COLUMNS, MISSING_TEXT_TOKENS, ORDER_COLUMNS, PRODUCT_COLUMNS
from orderlens.operators.cleaning import blank_to_null


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customer extract."""
    return read_table(spark, folder, "customers_raw")


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order extract."""
    return read_table(spark, folder, "orders_raw")


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue, used as it is."""
    return read_table(spark, folder, "products")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files landed in the inbound drop."""
    return read_table(spark, folder, "landing_files")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the landed files."""
    return read_table(spark, folder, "landing_lines")


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of a headered CSV extract, all as text.

    Columns are found by the header's names, in whatever order; one that is
    missing is an error.  Quoted fields may span lines, so a file is read by
    one task: large extracts should come as several files with the same header.
    Doubled quotes are unescaped and outer spaces kept.  Empty fields and
    missing tokens are null.
    """
    table = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [name for name in columns if name not in table.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return blank_to_null(table.select(*columns), tokens=MISSING_TEXT_TOKENS)


def read_raw_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw order extract in CSV form."""
    return read_raw_csv(spark, path, ORDER_COLUMNS)


def read_raw_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw customer extract in CSV form."""
    return read_raw_csv(spark, path, CUSTOMER_COLUMNS)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """A product catalogue in CSV form: missing tokens are null, prices are numbers."""
    return read_raw_csv(spark, path, PRODUCT_COLUMNS).withColumn("unit_price", F.expr("try_cast(unit_price as double)"))
