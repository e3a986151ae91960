"""How landed files change each month's revenue, day by day, every order counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import year_month
from orderlens.functions.money import money_parts, money_value
from orderlens.plans import ingest
from orderlens.plans.keyed_table import KeyedTable
from orderlens.plans.refresh import pending_runs
from orderlens.streaming.landed import clean_landed_orders

_ARRIVAL = ["received_at", "file_id", "line_no"]
_DAY_ENDS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("landing_date", T.DateType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()), T.StructField("month", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])


def last_row_of_day(rows: DataFrame) -> DataFrame:
    """The last row of each order and landing date by arrival."""
    last = rows.groupBy("order_id", "landing_date").agg(F.max(F.struct(*_ARRIVAL, "month", "amount")).alias("last"))
    return last.select("order_id", "landing_date", "last.*")


class Restatements:
    """Each landed order as it stood at the end of every day on which it was sent.

    ``month`` is the month whose revenue the order counts towards, null while it
    counts towards none.  A refresh rewrites only the parts that hold its orders,
    and takes every ingest run once.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark = spark
        self.table = KeyedTable(spark, root, "order_id", _DAY_ENDS, last_row_of_day, parts)

    def refresh(self, ingest_root: str) -> None:
        """Merge the order rows of all ingest runs not merged yet."""
        if runs := pending_runs(self.spark, self.table.root, ingest_root):
            arrived = ingest.read_runs(self.spark, ingest_root, ingest.REGISTRY, runs).select("file_id", "received_at")
            rows = clean_landed_orders(ingest.read_runs(self.spark, ingest_root, ingest.ORDERS, runs)).where("order_id is not null")
            rows = rows.join(arrived, "file_id").select(
                "order_id", F.to_date("received_at").alias("landing_date"), *_ARRIVAL,
                F.when(F.col("status") == "completed", year_month("order_date")).alias("month"),
                F.coalesce("amount", F.lit(0.0)).alias("amount"))
            self.table.merge(rows, runs[-1])

    def read(self) -> DataFrame:
        """Per landing date and month that it changed: orders added and removed, the change in revenue and the revenue since."""
        by_order = Window.partitionBy("order_id").orderBy("landing_date")
        days = self.table.read().withColumns({"month_before": F.lag("month").over(by_order), "amount_before": F.lag("amount").over(by_order)})
        moved = ~F.col("month").eqNullSafe(F.col("month_before"))
        changed = days.where(moved | (F.col("amount") != F.col("amount_before")))
        sides = F.array(
            F.struct(F.col("month"), F.col("amount"), moved.alias("starts"), F.lit(False).alias("stops")),
            F.struct(F.col("month_before").alias("month"), (-F.col("amount_before")).alias("amount"), F.lit(False).alias("starts"), moved.alias("stops")),
        )
        daily = (
            changed.select("landing_date", F.inline(sides)).where("month is not null")
            .groupBy("landing_date", F.col("month").alias("order_year_month"))
            .agg(F.count_if("starts").alias("orders_added"), F.count_if("stops").alias("orders_removed"), money_parts("amount").alias("change"))
        )
        so_far = Window.partitionBy("order_year_month").orderBy("landing_date")
        total = F.sum("change.exact").over(so_far).cast("double") + F.sum("change.rest").over(so_far)
        return daily.select("landing_date", "order_year_month", "orders_added", "orders_removed",
                            money_value("change").alias("revenue_change"), total.alias("total_revenue")).orderBy("landing_date", "order_year_month")
