"""Cleaned tables and reports that are kept up to date as files land.

Each table starts from an extract and then takes the rows of every ingest run
(:mod:`orderlens.plans.ingest`) once: its own runs carry the ids of the ingest
runs that they cover, so repeating a refresh adds nothing and a stopped one is
taken up again.  What is read and computed follows the landed rows, not the whole
history.  Ingest runs and refreshes must not overlap in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.config import CUSTOMER_COLUMNS, ORDER_COLUMNS, REPORT_NAMES
from orderlens.functions import email_is_valid
from orderlens.operators import cleaning
from orderlens.operators.medians import COUNT, VALUE, value_histogram, with_buckets
from orderlens.plans import ingest, jobs, store
from orderlens.plans.keyed_table import KeyedTable
from orderlens.streaming.landed import clean_landed_orders

EXTRACT_RUN = store.sequence_id(0)  # sorts before every ingest run
REPORT_KEYS = {"monthly_revenue": "order_year_month", "top_customers": "customer_id", "category_performance": "category", "regional_analysis": "region"}


def pending_runs(spark: SparkSession, root: str, ingest_root: str) -> list[str]:
    """Committed ingest runs that the table under ``root`` does not cover yet, oldest first."""
    latest = store.latest_run(spark, root) or ""
    return [run for run in store.committed_runs(spark, ingest_root) if run > latest]


class CustomerTable:
    """The cleaned customer table: the latest record of every customer, extract and landed files together."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        typed = T.StructType([f for f in schemas.CLEAN_CUSTOMERS.fields if f.name != "is_valid_email"])
        self.spark = spark
        self.table = KeyedTable(spark, root, "customer_id", typed, cleaning.dedup_latest, parts)

    def start(self, raw_customers: DataFrame) -> None:
        """Take the customer extract, once."""
        self.table.merge(cleaning.customers_before_dedup(raw_customers), EXTRACT_RUN)

    def refresh(self, ingest_root: str) -> None:
        """Merge the customer rows of all ingest runs not merged yet; only parts with new rows are rewritten."""
        if runs := pending_runs(self.spark, self.table.root, ingest_root):
            landed = ingest.read_runs(self.spark, ingest_root, ingest.CUSTOMERS, runs).select(*CUSTOMER_COLUMNS)
            self.table.merge(cleaning.customers_before_dedup(landed), runs[-1])

    def read(self) -> DataFrame:
        """One row per customer, as :func:`orderlens.operators.cleaning.clean_customers` gives them."""
        return self.table.read().withColumn("is_valid_email", email_is_valid("email")).select(*cleaning.CLEAN_CUSTOMER_COLUMNS)


class OrderTable:
    """The cleaned order table, refreshed from stored counts of how often each product has each amount.

    Every run keeps its new rows: ``filled=0`` holds those with an amount of their
    own, which never change again, and ``filled=1`` those whose amount is a median.
    It also writes the counts over all rows so far and, from the medians that these
    give, all rows of the second kind anew.  Rows of the first kind, and the
    extract, are not read again.
    """

    _ROWS = "order_id string, customer_id string, product string, amount double, order_date date, status string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self, raw_orders: DataFrame) -> None:
        """Take the order extract, once."""
        self._add(raw_orders, EXTRACT_RUN)

    def refresh(self, ingest_root: str) -> None:
        """Add the order rows of all ingest runs not added yet and refill earlier rows where medians moved."""
        if runs := pending_runs(self.spark, self.root, ingest_root):
            self._add(ingest.read_runs(self.spark, ingest_root, ingest.ORDERS, runs), runs[-1])

    def _rows(self, runs: list[str], filled: int) -> DataFrame:
        folders = [f"{store.run_path(self.root, run, 'rows')}/filled={filled}" for run in runs]
        folders = [folder for folder in folders if store.exists(self.spark, folder)]
        return self.spark.read.schema(self._ROWS).parquet(*folders) if folders else self.spark.createDataFrame([], self._ROWS)

    def _add(self, raw: DataFrame, run_id: str) -> None:
        if store.is_committed(self.spark, self.root, run_id):
            return
        typed = cleaning.typed_orders(raw.select(*ORDER_COLUMNS)).drop("amount_text")
        typed.withColumn("filled", cleaning.needs_amount().cast("int")).write.mode("overwrite").partitionBy("filled").parquet(
            store.run_path(self.root, run_id, "rows"))
        earlier = [run for run in store.committed_runs(self.spark, self.root) if run < run_id]
        new = self._rows([run_id], 0).unionByName(self._rows([run_id], 1))
        counts = value_histogram(new, "amount", ["product"])
        if earlier:
            known = store.read_table(self.spark, self.root, earlier[-1], "counts")
            counts = with_buckets(known.select("product", VALUE, COUNT).unionByName(counts.select("product", VALUE, COUNT))
                                  .groupBy("product", VALUE).agg(F.sum(COUNT).alias(COUNT)))
        store.write_table(counts, self.root, run_id, "counts")
        medians = cleaning.amount_medians(store.read_table(self.spark, self.root, run_id, "counts"))
        store.write_table(cleaning.fill_amounts(self._rows([*earlier, run_id], 1), medians), self.root, run_id, "filled")
        store.commit(self.spark, self.root, run_id)

    def counts(self) -> DataFrame:
        """How often each amount occurs per product before filling: product, amount, n; missing amounts are null."""
        return store.read_latest(self.spark, self.root, "counts").select("product", F.col(VALUE).alias("amount"), F.col(COUNT).alias("n"))

    def read(self) -> DataFrame:
        """One row per kept order row, as :func:`orderlens.operators.cleaning.clean_orders` gives them."""
        own = self._rows(store.committed_runs(self.spark, self.root), 0)
        return cleaning.finished_orders(own.unionByName(store.read_latest(self.spark, self.root, "filled")))


_ARRIVAL = ["received_at", "file_id", "line_no"]
_STATE_ROWS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()), T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("customer_id", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("order_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("times", T.LongType()),
])


def last_two_rows(rows: DataFrame) -> DataFrame:
    """The last two rows of each order by arrival; ``times`` still adds up to the number of rows sent.

    Spark keeps two rows per order on the map side, so an order sent very often
    does not gather in one task.
    """
    latest_first = Window.partitionBy("order_id").orderBy(*[F.desc(c) for c in _ARRIVAL])
    last = rows.drop("times").withColumn("_back", F.row_number().over(latest_first)).where("_back <= 2")
    sent = rows.groupBy("order_id").agg(F.sum("times").alias("_sent"), F.count("*").alias("_rows"))
    times = F.when(F.col("_back") == 2, 1).otherwise(F.col("_sent") - F.least(F.col("_rows") - 1, F.lit(1)))
    return last.join(sent, "order_id").withColumn("times", times.cast("long")).select(*_STATE_ROWS.names)


class OrderStates:
    """The current state of every landed order, with the status before it and how often it was sent."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        self.table = KeyedTable(spark, root, "order_id", _STATE_ROWS, last_two_rows, parts)

    def refresh(self, ingest_root: str) -> None:
        """Merge the order rows of all ingest runs not merged yet."""
        if runs := pending_runs(self.spark, self.table.root, ingest_root):
            arrived = ingest.read_runs(self.spark, ingest_root, ingest.REGISTRY, runs).select("file_id", "received_at")
            rows = clean_landed_orders(ingest.read_runs(self.spark, ingest_root, ingest.ORDERS, runs)).where("order_id is not null")
            self.table.merge(rows.join(arrived, "file_id").withColumn("times", F.lit(1).cast("long")), runs[-1])

    def read(self) -> DataFrame:
        """One row per order id: the fields of its last row, nulls included, previous_status and times_sent."""
        fields = ["customer_id", "product", "amount", "order_date", "status"]
        row = F.struct(*_ARRIVAL, *fields)
        states = self.table.read().groupBy("order_id").agg(
            F.max(row).alias("last"), F.min(row).alias("first"), F.count("*").alias("held"), F.sum("times").alias("times_sent"))
        return states.select("order_id", *[f"last.{c}" for c in fields], F.when(F.col("held") > 1, F.col("first.status")).alias("previous_status"),
                             "times_sent", "last.file_id", "last.line_no")


def publish_reports(spark: SparkSession, customers: CustomerTable, orders: OrderTable, products: DataFrame, root: str) -> str:
    """Write the four reports over the tables' current state as one committed run; returns its id.

    The run is named after the latest one that the order table covers, so
    publishing the same state again changes nothing.
    """
    run_id = store.latest_run(spark, orders.root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {orders.root}")
    if not store.is_committed(spark, root, run_id):
        jobs.analyse_into(spark, customers.read(), orders.read(), products, root, run_id)
        store.commit(spark, root, run_id)
    return run_id


def report_changes(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """Every report row of either run with its revenue in both: report, report_key, revenue_before, revenue_after."""
    changes = None
    for name in REPORT_NAMES:
        old, new = (
            store.read_table(spark, root, run, name).select(F.col(REPORT_KEYS[name]).alias("report_key"), F.col(jobs.REPORT_MONEY[name]).alias(side))
            for run, side in ((before, "revenue_before"), (after, "revenue_after"))
        )
        part = old.join(new, "report_key", "full").select(F.lit(name).alias("report"), "report_key", "revenue_before", "revenue_after")
        changes = part if changes is None else changes.unionByName(part)
    return changes
