"""How buyers come back, where they moved, what they buy together, and how many there are in a rolling year.

All functions read the completed enriched rows (see
:func:`orderlens.operators.enrich.completed_orders`).  Rows are first added up per
customer and month or day, so what is shuffled after that, and what a customer with
very many orders brings to one task, is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import merged_money, money_parts, money_value

SKETCH_BITS = 14  # a full sketch takes 8 KB and is off by about 0.8%


def _month_number(month: Column | str) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def cohort_retention(completed: DataFrame) -> DataFrame:
    """How many customers who first bought in one month bought in each later month, and for how much.

    A row per cohort and month in which any of its customers bought.  Rows
    without a customer or a date are left out.
    """
    monthly = (
        completed.where("customer_id is not null and order_year_month is not null")
        .groupBy("customer_id", "order_year_month").agg(money_parts("amount").alias("spent"))
        .withColumn("cohort_month", F.min("order_year_month").over(Window.partitionBy("customer_id")))
    )
    cohorts = monthly.groupBy("cohort_month", "order_year_month").agg(
        F.count(F.lit(1)).alias("buyers"), money_value(merged_money("spent")).alias("total_revenue"))
    # Every customer of a cohort bought in its first month.
    first = F.when(F.col("order_year_month") == F.col("cohort_month"), F.col("buyers"))
    return cohorts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", "order_year_month",
        (_month_number("order_year_month") - _month_number("cohort_month")).alias("months_since"),
        "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "total_revenue",
    ).orderBy("cohort_month", "order_year_month")


def region_history(typed_customers: DataFrame) -> DataFrame:
    """Every region a customer had, with the days from which and before which it held.

    ``typed_customers`` are customer rows before deduplication.  A record holds
    from its signup date until the customer's next one; the last has no end.
    Of several records of one day the first by name, email and region counts,
    nulls last.  Undated records are left out; those without an id are one customer.
    """
    order = [part for c in ("name", "email", "region") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    records = typed_customers.where("signup_date is not null").groupBy("customer_id", "signup_date").agg(F.min(F.struct(*order)).alias("record"))
    following = F.lead("signup_date").over(Window.partitionBy("customer_id").orderBy("signup_date"))
    return records.select("customer_id", "record.region", F.col("signup_date").alias("valid_from"), following.alias("valid_before"))


def revenue_by_past_region(completed: DataFrame, history: DataFrame) -> DataFrame:
    """Completed orders and revenue by the region a customer had when ordering and the region now.

    An order before a customer's first record counts for that record's region.
    An undated order, or one of a customer without dated records, counts for
    the region now.  Orders without a region are left out.

    Records and daily totals are laid out in time order per customer and each
    total takes the record before it, so no order meets all records.
    """
    daily = completed.where("region is not null").groupBy("customer_id", "order_date", F.col("region").alias("region_now")).agg(
        F.count("order_id").alias("orders"), money_parts("amount").alias("spent"))
    dated = daily.where("order_date is not null").withColumnRenamed("order_date", "day")
    records = history.select("customer_id", F.col("valid_from").alias("day"), F.col("region").alias("record"))
    # At equal days the record comes first: it holds from its own day on.
    in_time = Window.partitionBy("customer_id").orderBy("day", F.col("record").isNull())
    before = F.last("record", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("record", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = dated.unionByName(records, allowMissingColumns=True).withColumn("region_then", F.coalesce(before, first, "region_now"))
    columns = ["region_then", "region_now", "orders", "spent"]
    undated = daily.where("order_date is null").withColumn("region_then", F.col("region_now"))
    return (
        placed.where("region_now is not null").select(*columns).unionByName(undated.select(*columns))
        .groupBy("region_then", "region_now")
        .agg(F.sum("orders").alias("num_orders"), money_value(merged_money("spent")).alias("total_revenue"))
        .orderBy("region_then", "region_now")
    )


def buyer_summaries(completed: DataFrame) -> DataFrame:
    """Per month, category and region, a sketch from which distinct buyers are counted.

    Sketches of one customer set, taken in any number of parts, merge to the
    same sketch.  Summaries of later orders can therefore be stored beside the
    earlier ones, and adding some twice changes nothing.  ``bought`` is false where
    no row has a customer; such rows only tell that the month has orders.
    """
    return completed.where("order_year_month is not null").groupBy("order_year_month", "category", "region").agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"), (F.count("customer_id") > 0).alias("bought"))


def rolling_buyers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Distinct buyers over ``months`` months up to each month that has orders, from :func:`buyer_summaries` alone.

    One row per month with scope 'all', and one per category and per region that
    was bought from in these months.  Counts are estimates within a few percent.
    """
    number = _month_number("order_year_month").alias("month")
    ends = summaries.select(number, "order_year_month").distinct()
    scopes = {"all": F.lit(None).cast("string"), "category": F.col("category"), "region": F.col("region")}
    named = F.explode(F.array(*[F.struct(F.lit(scope).alias("scope"), value.alias("value")) for scope, value in scopes.items()]))
    monthly = (
        summaries.select(number, "buyers", "bought", named.alias("of"))
        .where("of.scope = 'all' or (of.value is not null and bought)")
        .groupBy("month", "of").agg(F.hll_union_agg("buyers").alias("buyers"))
    )
    reached = monthly.withColumn("month", F.explode(F.sequence(F.col("month"), F.col("month") + (months - 1))))
    return (
        reached.join(ends, "month").groupBy("order_year_month", "of.scope", "of.value")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
        .orderBy("order_year_month", "scope", "value")
    )


def bought_together(completed: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its buyers bought too, at any time.

    Only catalogue products count, and each buyer once.  Ties go to the
    smaller name.  buyer_share is the part of the product's buyers.

    Buyers of the same products are counted as one basket, which has at most
    the catalogue's names; counts of pairs are added up before the shuffle.
    """
    names = products.select(F.col("product_name").alias("product")).distinct()
    bought = completed.where("customer_id is not null").select("customer_id", "product").distinct().join(names, "product", "left_semi")
    baskets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    # Each product with itself, which counts its buyers, and with those after it.
    first = baskets.select("n", "basket", F.posexplode("basket").alias("at", "product"))
    pairs = first.select("n", "product", F.explode(F.slice("basket", F.col("at") + 1, F.size("basket"))).alias("other_product"))
    shared = pairs.groupBy("product", "other_product").agg(F.sum("n").alias("shared_buyers"))
    both = F.array_distinct(F.array(F.struct("product", "other_product"), F.struct(F.col("other_product").alias("product"), F.col("product").alias("other_product"))))
    # A product itself stands at position 0.
    ranked = Window.partitionBy("product").orderBy(F.col("product") != F.col("other_product"), F.desc("shared_buyers"), "other_product")
    return (
        shared.select("shared_buyers", F.inline(both))
        .select("product", (F.row_number().over(ranked) - 1).alias("position"), "other_product", "shared_buyers",
                (F.col("shared_buyers") / F.first("shared_buyers").over(ranked)).alias("buyer_share"))
        .where(F.col("position").between(1, k))
    )
