"""The four stored reports and the churn rule.

All reports read the completed enriched rows (see
:func:`orderlens.operators.enrich.completed_orders`).  A null group key drops
its rows, as each report defines; sums over no rows are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import CHURN_DAYS, TOP_K
from orderlens.functions.money import money_sum


def monthly_revenue(completed: DataFrame) -> DataFrame:
    """Revenue per order_year_month, ascending; undated orders are left out, gaps not filled."""
    return (
        completed.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month")
        .agg(money_sum("amount").alias("total_revenue"))
        .orderBy("order_year_month")
    )


def customer_spend(completed: DataFrame) -> DataFrame:
    """Spend per (customer_id, name, region); a null in any key drops the row."""
    keys = ["customer_id", "name", "region"]
    return (
        completed.where(F.col("customer_id").isNotNull() & F.col("name").isNotNull()
                        & F.col("region").isNotNull())
        .groupBy(*keys)
        .agg(money_sum("amount").alias("total_spend"))
    )


def category_performance(completed: DataFrame) -> DataFrame:
    """Revenue, order count (rows with an amount) and their ratio per category."""
    agg = (
        completed.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            money_sum("amount").alias("total_revenue"),
            F.count("amount").alias("num_orders"),
        )
    )
    return agg.select(
        "category",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("num_orders")).alias("avg_order_value"),
        "num_orders",
    ).orderBy("category")


def _regional(completed: DataFrame, distinct_customers: F.Column) -> DataFrame:
    agg = (
        completed.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            distinct_customers.alias("num_customers"),
            F.count("order_id").alias("num_orders"),
            money_sum("amount").alias("total_revenue"),
        )
    )
    return agg.select(
        "region",
        "num_customers",
        "num_orders",
        "total_revenue",
        F.when(F.col("num_customers") > 0, F.col("total_revenue") / F.col("num_customers"))
        .alias("avg_revenue_per_customer"),
    ).orderBy("region")


def regional_analysis(completed: DataFrame) -> DataFrame:
    """Distinct customers, orders with an id, revenue and revenue per customer per region."""
    return _regional(completed, F.count_distinct("customer_id"))


def revenue_drilldown(completed: DataFrame) -> DataFrame:
    """Revenue, orders and customers for every combination of month, category and region, with subtotals.

    The three flags tell which of them a row is broken down by.  A missing value
    is a group of its own: null with its flag true.
    """
    return (
        completed.cube("order_year_month", "category", "region")
        .agg(
            (F.grouping("order_year_month") == 0).alias("by_month"),
            (F.grouping("category") == 0).alias("by_category"),
            (F.grouping("region") == 0).alias("by_region"),
            money_sum("amount").alias("total_revenue"),
            F.count("order_id").alias("num_orders"),
            F.count_distinct("customer_id").alias("num_customers"),
        )
        .select("by_month", "by_category", "by_region", "order_year_month", "category", "region",
                "total_revenue", "num_orders", "num_customers")
    )


def approx_regional_analysis(completed: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Regional report with HyperLogLog++ distinct-customer counts.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the count
    well within 5% of the exact one.  Where the sketch estimates fewer than
    ``exact_below`` customers, a region's exact count is used instead; only
    those small regions pay for an exact distinct.
    """
    sketch = _regional(completed, F.approx_count_distinct("customer_id", rsd))
    small = sketch.where(F.col("num_customers") < F.lit(int(exact_below * 1.25)))
    exact = (
        completed.where(F.col("region").isNotNull())
        .join(small.select("region"), "region", "left_semi")
        .groupBy("region")
        .agg(F.count_distinct("customer_id").alias("_exact"))
    )
    out = sketch.join(exact, "region", "left").withColumn(
        "num_customers", F.coalesce(F.col("_exact"), F.col("num_customers"))
    )
    return out.select(
        "region",
        "num_customers",
        "num_orders",
        "total_revenue",
        F.when(F.col("num_customers") > 0, F.col("total_revenue") / F.col("num_customers"))
        .alias("avg_revenue_per_customer"),
    ).orderBy("region")


def churn_cutoff(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """One row: latest order_date over all orders (any status) and that date minus ``days``."""
    return orders.agg(F.max("order_date").alias("latest_date")).select(
        "latest_date", F.date_sub("latest_date", days).alias("cutoff_date")
    )


def active_customers(completed: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Distinct customer ids with a completed order on or after the cutoff (inclusive).

    The cutoff is a one-row table, read as a scalar subquery; undated orders
    and a null cutoff never qualify.
    """
    cutoff_date = cutoff.select(F.max("cutoff_date")).scalar()
    return (
        completed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .where(F.col("order_date") >= cutoff_date)
        .select("customer_id")
        .distinct()
    )


def flag_churned(rows: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``churned``: true unless customer_id is in ``active``; never null.

    Written as a left join to a marker column rather than NOT IN, which stops
    returning true once the set holds a null.
    """
    marker = active.select(F.col("customer_id").alias("_active_id")).distinct()
    joined = rows.join(marker, rows["customer_id"] == marker["_active_id"], "left")
    return joined.withColumn("churned", F.col("_active_id").isNull()).drop("_active_id")


def churn_flag(spend: DataFrame, active: DataFrame) -> DataFrame:
    """Every customer_spend row with its churn flag."""
    return flag_churned(spend, active).select(
        "customer_id", "name", "region", "total_spend", "churned"
    )


def top_customers(spend: DataFrame, active: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest total_spend rows (ties by customer_id), each with a churn flag.

    The top-k is a distributed take-ordered; the active set is first reduced
    to the ``k`` leaders' ids (a broadcast of at most ``k`` rows), so the flag
    never joins the full active set.
    """
    top = spend.orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(k)
    leaders_active = active.join(
        F.broadcast(top.select("customer_id")), "customer_id", "left_semi"
    )
    return (
        flag_churned(top, leaders_active)
        .select("customer_id", "name", "region", "total_spend", "churned")
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
    )
