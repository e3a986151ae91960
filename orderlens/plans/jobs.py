"""The cleaning, analysis and nightly refresh jobs.

Each job reads whole tables, writes its outputs into one run folder and
commits the run (see :mod:`orderlens.plans.store`), so a stop at any point
leaves the previously committed outputs in place and a rerun produces a
complete, identical set.  Inputs are checked before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import REPORT_NAMES, TOP_K
from orderlens.functions.money import money_sum
from orderlens.operators import cleaning, dashboard, enrich, quality, reports
from orderlens.plans import store
from orderlens.sources import tables

CUSTOMERS = "customers_clean"
ORDERS = "orders_clean"
PRODUCTS = "products"
COMPLETED = "completed_orders"
REPORT_MONEY = {
    "monthly_revenue": "total_revenue",
    "top_customers": "total_spend",
    "category_performance": "total_revenue",
    "regional_analysis": "total_revenue",
}


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ValueError when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")


def _write_small(df: DataFrame, root: str, run_id: str, table: str) -> None:
    """Write a report-sized table (bounded by calendar months, k, categories or regions) as one file."""
    store.write_table(df.coalesce(1), root, run_id, table)


def clean_tables_into(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, root: str, run_id: str
) -> None:
    """Write cleaned customers and orders into a run."""
    store.write_table(cleaning.clean_customers(raw_customers), root, run_id, CUSTOMERS)
    store.write_table(cleaning.clean_orders(raw_orders), root, run_id, ORDERS)


def clean_into(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, root: str, run_id: str
) -> None:
    """Write cleaned customers and orders, the cleaning report and the counters into a run."""
    require_rows(raw_customers, "customer extract")
    require_rows(raw_orders, "order extract")
    clean_tables_into(spark, raw_customers, raw_orders, root, run_id)
    customers = store.read_table(spark, root, run_id, CUSTOMERS)
    orders = store.read_table(spark, root, run_id, ORDERS)
    _write_small(
        quality.cleaning_report(raw_customers, customers, raw_orders, orders),
        root, run_id, "cleaning_report",
    )
    _write_small(quality.cleaning_counters(raw_customers, raw_orders), root, run_id, "cleaning_counters")


def analyse_into(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, products: DataFrame,
    root: str, run_id: str, k: int = TOP_K,
) -> None:
    """Write the unmatched-row audit and the four reports into a run.

    The completed, enriched rows are written once and every report reads
    them, so the joins run once rather than once per report.
    """
    require_rows(customers, "cleaned customers")
    require_rows(orders, "cleaned orders")
    require_rows(products, "product catalogue")
    _write_small(quality.unmatched_audit(orders, customers, products), root, run_id, "unmatched_audit")
    completed = enrich.completed_orders(enrich.enrich_orders(orders, customers, products))
    store.write_table(completed, root, run_id, COMPLETED)
    completed = store.read_table(spark, root, run_id, COMPLETED)
    cutoff = reports.churn_cutoff(orders)
    active = reports.active_customers(completed, cutoff)
    _write_small(reports.monthly_revenue(completed), root, run_id, "monthly_revenue")
    _write_small(
        reports.top_customers(reports.customer_spend(completed), active, k), root, run_id, "top_customers"
    )
    _write_small(reports.category_performance(completed), root, run_id, "category_performance")
    _write_small(reports.regional_analysis(completed), root, run_id, "regional_analysis")


def report_summary(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """One row per written report: its name, row count and money total (0 when empty)."""
    out = None
    for name in REPORT_NAMES:
        df = store.read_table(spark, root, run_id, name)
        part = df.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            money_sum(REPORT_MONEY[name]).alias("total_revenue"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_audit(counters: DataFrame, report: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One data-quality table: cleaning counters, per-column nulls and unmatched join counts.

    Columns: scope, column_name, metric, value.  Figures a column does not
    have (nulls after cleaning for a dropped column) are left out.
    """
    from_counters = counters.select(
        F.lit("counter").alias("scope"), F.lit(None).cast("string").alias("column_name"),
        "metric", F.col("value").cast("bigint").alias("value"),
    )
    per_column = report.select(
        F.col("table_name").alias("scope"),
        "column_name",
        F.inline(F.array(
            F.struct(F.lit("nulls_before").alias("metric"), F.col("nulls_before").alias("value")),
            F.struct(F.lit("nulls_after").alias("metric"), F.col("nulls_after").alias("value")),
        )),
    ).where(F.col("value").isNotNull())
    per_table = report.groupBy(F.col("table_name").alias("scope")).agg(
        F.first("rows_before").alias("rows_before"),
        F.first("rows_after").alias("rows_after"),
        F.first("duplicates_removed").alias("duplicates_removed"),
    ).select(
        "scope",
        F.lit(None).cast("string").alias("column_name"),
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
            for m in ("rows_before", "rows_after", "duplicates_removed")
        ])),
    )
    joins = unmatched.select(
        F.lit("join").alias("scope"),
        F.lit(None).cast("string").alias("column_name"),
        F.inline(F.array(
            F.struct(F.lit("missing_customers").alias("metric"), F.col("missing_customers").alias("value")),
            F.struct(F.lit("missing_products").alias("metric"), F.col("missing_products").alias("value")),
        )),
    )
    return (
        from_counters.unionByName(per_column.select("scope", "column_name", "metric",
                                                    F.col("value").cast("bigint").alias("value")))
        .unionByName(per_table)
        .unionByName(joins.select("scope", "column_name", "metric", F.col("value").cast("bigint").alias("value")))
    )


def read_reports(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    """The four reports of a run by name."""
    return {name: store.read_table(spark, root, run_id, name) for name in REPORT_NAMES}


def cleaning_job(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, root: str
) -> str:
    """Clean both extracts into a new committed run under ``root``; returns the run id."""
    run_id = store.new_run_id()
    clean_into(spark, raw_customers, raw_orders, root, run_id)
    store.commit(spark, root, run_id)
    return run_id


def analysis_job(
    spark: SparkSession, cleaned_root: str, products: DataFrame, root: str, k: int = TOP_K
) -> str:
    """Report over the latest committed cleaning run into a new committed run; returns its id."""
    source = store.latest_run(spark, cleaned_root)
    if source is None:
        raise FileNotFoundError(f"no committed cleaning run under {cleaned_root}")
    customers = store.read_table(spark, cleaned_root, source, CUSTOMERS)
    orders = store.read_table(spark, cleaned_root, source, ORDERS)
    run_id = store.new_run_id()
    analyse_into(spark, customers, orders, products, root, run_id, k)
    store.commit(spark, root, run_id)
    return run_id


def nightly_refresh(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, products: DataFrame,
    root: str, k: int = TOP_K,
) -> str:
    """Clean, report and publish dashboard records and audits as one committed run.

    Everything a reader needs (clean tables, reports, dashboard records,
    quality audit, headline totals) is in the same run, so readers never mix
    outputs of two runs.  A stopped refresh is simply run again.
    """
    run_id = store.new_run_id()
    clean_into(spark, raw_customers, raw_orders, root, run_id)
    customers = store.read_table(spark, root, run_id, CUSTOMERS)
    orders = store.read_table(spark, root, run_id, ORDERS)
    analyse_into(spark, customers, orders, products, root, run_id, k)
    published = read_reports(spark, root, run_id)
    _write_small(dashboard.report_records(published), root, run_id, "dashboard_records")
    _write_small(
        quality_audit(
            store.read_table(spark, root, run_id, "cleaning_counters"),
            store.read_table(spark, root, run_id, "cleaning_report"),
            store.read_table(spark, root, run_id, "unmatched_audit"),
        ),
        root, run_id, "quality_audit",
    )
    _write_small(
        dashboard.kpi_totals(
            published["monthly_revenue"], published["regional_analysis"], published["category_performance"]
        ),
        root, run_id, "kpi_totals",
    )
    store.commit(spark, root, run_id)
    return run_id


def csv_extracts_job(spark: SparkSession, customers_csv: str, orders_csv: str, products_csv: str, root: str) -> str:
    """Clean and report from three CSV extracts as one committed run; returns its id.

    An extract that is missing, empty or has only a header fails the job before
    anything is written.
    """
    raw_customers = tables.read_raw_customers_csv(spark, customers_csv)
    raw_orders = tables.read_raw_orders_csv(spark, orders_csv)
    products = tables.read_products_csv(spark, products_csv)
    for df, what in ((raw_customers, "customer extract"), (raw_orders, "order extract"), (products, "catalogue")):
        require_rows(df, what)
    run_id = store.new_run_id()
    clean_into(spark, raw_customers, raw_orders, root, run_id)
    # A row without a name can match no order.
    store.write_table(products.where("product_name is not null"), root, run_id, PRODUCTS)
    customers, orders, products = (store.read_table(spark, root, run_id, name) for name in (CUSTOMERS, ORDERS, PRODUCTS))
    analyse_into(spark, customers, orders, products, root, run_id)
    store.commit(spark, root, run_id)
    return run_id


def enriched_orders(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Orders of all statuses with their customer and catalogue columns, from a run of :func:`csv_extracts_job`."""
    customers, orders, products = (store.read_table(spark, root, run_id, name) for name in (CUSTOMERS, ORDERS, PRODUCTS))
    return enrich.join_products(enrich.join_customers(orders, customers), products)


def quality_audit_job(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, products: DataFrame, root: str
) -> str:
    """Clean the extracts and write the data-quality audit table with them, as one committed run."""
    run_id = store.new_run_id()
    clean_into(spark, raw_customers, raw_orders, root, run_id)
    customers = store.read_table(spark, root, run_id, CUSTOMERS)
    orders = store.read_table(spark, root, run_id, ORDERS)
    _write_small(quality.unmatched_audit(orders, customers, products), root, run_id, "unmatched_audit")
    _write_small(
        quality_audit(
            store.read_table(spark, root, run_id, "cleaning_counters"),
            store.read_table(spark, root, run_id, "cleaning_report"),
            store.read_table(spark, root, run_id, "unmatched_audit"),
        ),
        root, run_id, "quality_audit",
    )
    store.commit(spark, root, run_id)
    return run_id


def report_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored report of the latest committed run, unfiltered.

    The name must be one of the four report names exactly; an unknown name,
    a missing report or an empty one is an error rather than an empty result.
    """
    if name not in REPORT_NAMES:
        raise KeyError(f"unknown report {name!r}; expected one of {REPORT_NAMES}")
    run = store.latest_run(spark, root)
    if run is None or not store.exists(spark, store.run_path(root, run, name)):
        raise FileNotFoundError(f"report {name!r} has not been written under {root}")
    df = store.read_table(spark, root, run, name)
    require_rows(df, f"report {name!r}")
    return df
