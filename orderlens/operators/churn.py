"""Churn beyond the top-customer report: every customer, and churn over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import CHURN_DAYS


def churn_flags_all_customers(
    customers: DataFrame, completed: DataFrame, cutoff: DataFrame
) -> DataFrame:
    """Each cleaned customer with the date of their last completed order and a churn flag.

    Customers match orders by exact customer_id, a null id matching the null
    id.  churned is false exactly when the last completed order is on or after
    the cutoff; with no cutoff (no dated order) everyone is churned.
    """
    last = completed.groupBy("customer_id").agg(F.max("order_date").alias("last_completed_date"))
    last = last.select(F.col("customer_id").alias("_cid"), "last_completed_date")
    joined = customers.select("customer_id").join(
        last, F.col("customer_id").eqNullSafe(F.col("_cid")), "left"
    )
    cutoff_date = cutoff.select(F.max("cutoff_date")).scalar()
    return joined.select(
        "customer_id",
        "last_completed_date",
        (~F.coalesce(F.col("last_completed_date") >= cutoff_date, F.lit(False))).alias("churned"),
    )


def churn_as_of_month_ends(
    orders: DataFrame, completed: DataFrame, months: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Buyers, active and churned customers at the last day of each report month.

    For month m with as-of day A(m), the cutoff is the latest order date (any
    status) on or before A(m), minus ``days``.  Buyers have a completed order
    dated on or before A(m); active buyers have one between the cutoff and A(m).

    Nothing pairs customers with months.  Because the latest date only grows
    from month to month, one completed order date d makes its customer active
    for a contiguous run of months: from the first month ending on or after d
    to the last month whose latest date is within ``days`` after d.  Each
    customer's runs are merged (a window over that customer's distinct dates,
    bounded by the calendar), turned into +1/-1 events, and a running sum over
    the months counts active customers.  Month and date tables are bounded by
    the calendar, not by the data volume.
    """
    report_months = months.select("order_year_month").where(
        F.col("order_year_month").isNotNull()
    ).distinct()
    report_months = report_months.select(
        "order_year_month",
        F.last_day(F.to_date(F.concat(F.col("order_year_month"), F.lit("-01")))).alias("as_of"),
    )
    ordered = Window.orderBy("as_of")
    # Latest order date of any status per calendar month, carried forward.
    month_max = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.last_day("order_date").alias("as_of"))
        .agg(F.max("order_date").alias("_mmax"))
    )
    timeline = (
        report_months.select("as_of", "order_year_month", F.lit(None).cast("date").alias("_mmax"))
        .unionByName(month_max.select("as_of", F.lit(None).cast("string").alias("order_year_month"), "_mmax"))
        # The default frame (range up to the current row) includes the
        # calendar month's own maximum.
        .withColumn("latest", F.max("_mmax").over(ordered))
        .where(F.col("order_year_month").isNotNull())
        .withColumn("pos", F.row_number().over(ordered))
    )

    dated = completed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    cust_dates = dated.select("customer_id", "order_date").distinct()
    dates = cust_dates.select(F.col("order_date").alias("d")).distinct()

    # For each distinct date: first month ending on or after it, and last month
    # whose latest date is within `days` after it.  Both are running counts over
    # a merge of dates and months in time order.
    # A month ending on the date itself still counts for that date, so at equal
    # times dates sort before month ends.
    events = (
        dates.select(F.col("d").alias("t"), F.lit(0).alias("_kind"), "d")
        .unionByName(timeline.select(F.col("as_of").alias("t"), F.lit(1).alias("_kind"),
                                     F.lit(None).cast("date").alias("d")))
    )
    start_pos = events.withColumn(
        "months_before",
        F.sum("_kind").over(Window.orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).where(F.col("_kind") == 0).select("d", (F.col("months_before") + 1).alias("p_start"))

    shifted = (
        dates.select(F.date_add("d", days).alias("t"), F.lit(1).alias("_kind"), "d")
        .unionByName(timeline.select(F.col("latest").alias("t"), F.lit(0).alias("_kind"),
                                     F.lit(None).cast("date").alias("d")))
        .where(F.col("t").isNotNull())
        .withColumn("_is_month", (F.col("_kind") == 0).cast("int"))
    )
    end_pos = shifted.withColumn(
        "p_end",
        F.sum("_is_month").over(Window.orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).where(F.col("_kind") == 1).select("d", "p_end")
    date_runs = start_pos.join(end_pos, "d").where(F.col("p_start") <= F.col("p_end"))

    runs = (
        cust_dates.join(date_runs, cust_dates["order_date"] == date_runs["d"])
        .groupBy("customer_id", "p_start")
        .agg(F.max("p_end").alias("p_end"))
    )
    by_customer = Window.partitionBy("customer_id").orderBy("p_start", "p_end")
    reach = F.max("p_end").over(by_customer.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        runs.withColumn("_reach", reach)
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("p_start") > F.col("_reach") + 1), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("customer_id", "_island")
        .agg(F.min("p_start").alias("s"), F.max("p_end").alias("e"))
    )
    active_delta = islands.select(F.col("s").alias("pos"), F.lit(1).alias("delta")).unionByName(
        islands.select((F.col("e") + 1).alias("pos"), F.lit(-1).alias("delta"))
    ).groupBy("pos").agg(F.sum("delta").alias("active_delta"))

    first_buy = (
        cust_dates.groupBy("customer_id").agg(F.min("order_date").alias("d"))
        .join(start_pos, "d")
        .groupBy(F.col("p_start").alias("pos"))
        .agg(F.count(F.lit(1)).alias("buyer_delta"))
    )

    by_pos = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        timeline.select("order_year_month", "pos")
        .join(active_delta, "pos", "left")
        .join(first_buy, "pos", "left")
        .withColumn("buyers", F.sum(F.coalesce("buyer_delta", F.lit(0))).over(by_pos).cast("bigint"))
        .withColumn("active", F.sum(F.coalesce("active_delta", F.lit(0))).over(by_pos).cast("bigint"))
    )
    return out.select(
        "order_year_month",
        "buyers",
        "active",
        (F.col("buyers") - F.col("active")).alias("churned"),
    ).orderBy("order_year_month")
