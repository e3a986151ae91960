"""Streaming reports kept current as landed files arrive.

Each job is an inbox stream whose micro-batch handler cleans the batch's
landed orders (or customers) and merges them into small state tables, one
committed version per batch id.  A new version is computed only from the
previous committed version and the batch, so a retried batch yields the same
version and nothing is counted twice.  No month or key is ever closed: a late
order updates its old month like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import email_is_valid
from orderlens.config import CHURN_DAYS
from orderlens.functions.money import MONEY_TYPE, merged_money, money_parts, money_value
from orderlens.operators import cleaning, enrich
from orderlens.plans import store
from orderlens.sources import landing
from orderlens.streaming.landed import REGISTRY, LandedBatch, _read_runs, previous_version


def _union(prev: DataFrame | None, delta: DataFrame) -> DataFrame:
    return delta if prev is None else prev.unionByName(delta)


class StreamingJob:
    """Base of the streaming jobs: registry of ingested files and versioned state.

    ``products`` is the static catalogue (joined to each batch, broadcast
    when its size check allows).
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.products = products
        self._broadcast = None if products is None else enrich.small_enough_to_broadcast(products)
        self.scratch = store.Scratch("landed-batch")  # tables that a batch reads more than once, until it is committed

    def landed(self, batch: DataFrame, batch_id: int) -> LandedBatch:
        registry = _read_runs(self.spark, self.root, REGISTRY, store.sequence_id(batch_id))
        return LandedBatch(batch, registry, self.scratch)

    def previous(self, table: str, batch_id: int) -> DataFrame | None:
        return previous_version(self.spark, self.root, table, batch_id)

    def enriched_completed(self, landed: LandedBatch) -> DataFrame:
        """The batch's cleaned rows with status 'completed', joined to the catalogue."""
        rows = landed.clean_orders().where(F.col("status") == "completed")
        return enrich.join_products(rows, self.products, self._broadcast)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        run = store.sequence_id(batch_id)
        if store.is_committed(self.spark, self.root, run):
            return  # a replayed batch; readers may be using its files
        landed = self.landed(batch, batch_id)
        store.write_table(landed.accepted_files(), self.root, run, REGISTRY)
        for table, df in self.update(landed, batch_id).items():
            store.write_table(df, self.root, run, table)
        store.commit(self.spark, self.root, run)
        self.scratch.drop_all()

    def update(self, landed: LandedBatch, batch_id: int) -> dict[str, DataFrame]:
        raise NotImplementedError

    def latest(self, table: str) -> DataFrame | None:
        run = store.latest_run(self.spark, self.root)
        if run is None or not store.exists(self.spark, store.run_path(self.root, run, table)):
            return None
        return store.read_table(self.spark, self.root, run, table)


class MonthlyRevenueJob(StreamingJob):
    """Completed revenue and order count per month."""

    def update(self, landed, batch_id):
        delta = (
            self.enriched_completed(landed)
            .where(F.col("order_year_month").isNotNull())
            .groupBy("order_year_month")
            .agg(
                money_parts("amount").alias("total_revenue"),
                F.count(F.lit(1)).alias("num_orders"),
            )
        )
        merged = _union(self.previous("monthly_revenue", batch_id), delta).groupBy("order_year_month").agg(
            merged_money("total_revenue").alias("total_revenue"), F.sum("num_orders").alias("num_orders")
        )
        return {"monthly_revenue": merged.coalesce(1)}

    def result(self) -> DataFrame:
        df = self.latest("monthly_revenue")
        if df is None:
            return self.spark.createDataFrame(
                [], "order_year_month string, total_revenue double, num_orders bigint"
            )
        return df.select(
            "order_year_month", money_value("total_revenue").alias("total_revenue"), "num_orders"
        ).orderBy("order_year_month")


class CategoryPerformanceJob(StreamingJob):
    """Completed revenue, order count (rows with an amount) and average per category."""

    def update(self, landed, batch_id):
        delta = (
            self.enriched_completed(landed)
            .where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(
                money_parts("amount").alias("total_revenue"),
                F.count("amount").alias("num_orders"),
            )
        )
        merged = _union(self.previous("category_state", batch_id), delta).groupBy("category").agg(
            merged_money("total_revenue").alias("total_revenue"), F.sum("num_orders").alias("num_orders")
        )
        return {"category_state": merged.coalesce(1)}

    def result(self) -> DataFrame:
        df = self.latest("category_state")
        if df is None:
            df = self.spark.createDataFrame([], "category string, total_revenue struct<exact: decimal(38,6), rest: double>, num_orders bigint")
        revenue = money_value("total_revenue")
        return df.select(
            "category",
            revenue.alias("total_revenue"),
            F.when(F.col("num_orders") > 0, revenue / F.col("num_orders"))
            .alias("avg_order_value"),
            "num_orders",
        ).orderBy("category")


class RegionalAnalysisJob(StreamingJob):
    """Exact distinct customers, orders with an id and revenue per region.

    Regions come from the cleaned customer table over ``customers`` (the raw
    extract), cleaned once and written before the first batch.  Distinct
    customers stay exact across batches: each batch stores only the
    (region, customer) pairs not seen before, found with an anti-join against
    the pairs of earlier batches.
    """

    def __init__(self, spark, root, products, raw_customers: DataFrame):
        super().__init__(spark, root, products)
        base = f"{root}/base"
        if store.latest_run(spark, base) is None:
            run = store.new_run_id()
            store.write_table(cleaning.clean_customers(raw_customers), base, run, "customers")
            store.commit(spark, base, run)
        self.customers = store.read_latest(spark, base, "customers")

    def update(self, landed, batch_id):
        completed = self.scratch.staged(self.enriched_completed(landed).select("customer_id", "order_id", "amount"))
        rows = enrich.join_customers(completed, self.customers).where(F.col("region").isNotNull())
        rows = self.scratch.staged(rows.select("region", *completed.columns))
        sums = rows.groupBy("region").agg(
            F.count("order_id").alias("num_orders"),
            money_parts("amount").alias("total_revenue"),
        )
        pairs = rows.where(F.col("customer_id").isNotNull()).select("region", "customer_id").distinct()
        seen = _read_runs(self.spark, self.root, "new_pairs", store.sequence_id(batch_id))
        new_pairs = self.scratch.staged(pairs if seen is None else pairs.join(seen, ["region", "customer_id"], "left_anti"))
        counts = new_pairs.groupBy("region").agg(F.count(F.lit(1)).alias("num_customers"))
        delta = sums.join(counts, "region", "full").select(
            "region",
            F.coalesce("num_customers", F.lit(0)).alias("num_customers"),
            F.coalesce("num_orders", F.lit(0)).alias("num_orders"),
            F.coalesce("total_revenue", F.struct(F.lit(0).cast(MONEY_TYPE).alias("exact"), F.lit(0.0).alias("rest"))).alias("total_revenue"),
        )
        merged = _union(self.previous("regional_state", batch_id), delta).groupBy("region").agg(
            F.sum("num_customers").alias("num_customers"),
            F.sum("num_orders").alias("num_orders"),
            merged_money("total_revenue").alias("total_revenue"),
        )
        return {"new_pairs": new_pairs, "regional_state": merged.coalesce(1)}

    def result(self) -> DataFrame:
        df = self.latest("regional_state")
        if df is None:
            df = self.spark.createDataFrame(
                [], "region string, num_customers bigint, num_orders bigint, total_revenue struct<exact: decimal(38,6), rest: double>"
            )
        revenue = money_value("total_revenue")
        return df.select(
            "region", "num_customers", "num_orders", revenue.alias("total_revenue"),
            F.when(F.col("num_customers") > 0, revenue / F.col("num_customers"))
            .alias("avg_revenue_per_customer"),
        ).orderBy("region")


class KpiTotalsJob(StreamingJob):
    """Revenue, orders with an id, distinct customers and distinct categories of completed rows."""

    def update(self, landed, batch_id):
        rows = self.scratch.staged(self.enriched_completed(landed).select("customer_id", "order_id", "category", "amount"))
        seen_c = _read_runs(self.spark, self.root, "new_customers", store.sequence_id(batch_id))
        seen_k = _read_runs(self.spark, self.root, "new_categories", store.sequence_id(batch_id))
        customers = rows.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        categories = rows.where(F.col("category").isNotNull()).select("category").distinct()
        if seen_c is not None:
            customers = customers.join(seen_c, "customer_id", "left_anti")
        if seen_k is not None:
            categories = categories.join(seen_k, "category", "left_anti")
        customers = self.scratch.staged(customers)
        sums = rows.agg(
            money_parts("amount").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
        )
        delta = sums.select(
            "*",
            customers.agg(F.count(F.lit(1))).scalar().alias("total_customers"),
            categories.agg(F.count(F.lit(1))).scalar().alias("total_categories"),
        )
        merged = _union(self.previous("kpi_totals", batch_id), delta).agg(
            merged_money("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_customers").alias("total_customers"),
            F.sum("total_categories").alias("total_categories"),
        )
        return {"new_customers": customers, "new_categories": categories, "kpi_totals": merged}

    def result(self) -> DataFrame:
        df = self.latest("kpi_totals")
        if df is None:
            return self.spark.createDataFrame(
                [(0.0, 0, 0, 0)],
                "total_revenue double, total_orders bigint, total_customers bigint, total_categories bigint",
            )
        return df.select(
            F.coalesce(money_value("total_revenue"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
            F.coalesce("total_categories", F.lit(0)).cast("bigint").alias("total_categories"),
        )


class ChurnStatusJob(StreamingJob):
    """Last completed order per customer and a churn flag against a cutoff that only moves forward."""

    def update(self, landed, batch_id):
        rows = landed.clean_orders()
        latest = rows.agg(F.max("order_date").alias("latest_date"))
        last = rows.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()).groupBy(
            "customer_id"
        ).agg(F.max("order_date").alias("last_completed_date"))
        latest = _union(self.previous("latest_date", batch_id), latest).agg(
            F.max("latest_date").alias("latest_date")
        )
        last = _union(self.previous("last_completed", batch_id), last).groupBy("customer_id").agg(
            F.max("last_completed_date").alias("last_completed_date")
        )
        return {"latest_date": latest, "last_completed": last}

    def result(self) -> DataFrame:
        last = self.latest("last_completed")
        latest = self.latest("latest_date")
        if last is None or latest is None:
            return self.spark.createDataFrame(
                [], "customer_id string, last_completed_date date, churned boolean"
            )
        cutoff = latest.select(F.date_sub(F.max("latest_date"), CHURN_DAYS)).scalar().alias("cutoff_date")
        return last.select("*", cutoff).select(
            "customer_id",
            "last_completed_date",
            (~F.coalesce(F.col("last_completed_date") >= F.col("cutoff_date"), F.lit(False))).alias("churned"),
        )


class CustomerUpsertJob(StreamingJob):
    """The cleaned customer table, with landed customer records merged in per micro-batch.

    The table starts as the cleaned extract; each batch's accepted customer
    rows are typed and merged by the latest-record rule, which is
    associative, so the result does not depend on batch boundaries.
    """

    def __init__(self, spark, root, raw_customers: DataFrame):
        super().__init__(spark, root, None)
        base = f"{root}/base"
        if store.latest_run(spark, base) is None:
            run = store.new_run_id()
            store.write_table(cleaning.clean_customers(raw_customers), base, run, "customers")
            store.commit(spark, base, run)
        self.base = store.read_latest(spark, base, "customers")

    def update(self, landed, batch_id):
        prev = self.previous("customers", batch_id)
        prev = self.base if prev is None else prev
        incoming = cleaning.customers_before_dedup(landed.customers)
        merged = cleaning.dedup_latest(
            prev.select(*incoming.columns).unionByName(incoming)
        ).withColumn("is_valid_email", email_is_valid("email"))
        return {"customers": merged.select(*cleaning.CLEAN_CUSTOMER_COLUMNS)}

    def result(self) -> DataFrame:
        df = self.latest("customers")
        return self.base if df is None else df


class FileQualityJob(StreamingJob):
    """Per landed file as it arrives: verdict, re-delivery and line and row quality counts."""

    def update(self, landed, batch_id):
        return {"file_quality": landing.file_quality_of(landed.summary, landed.lines)}

    def result(self) -> DataFrame:
        df = _read_runs(self.spark, self.root, "file_quality", None)
        if df is None:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        return df
