"""Data-quality audits: what cleaning changed and what the joins failed to match."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import MISSING_TOKENS, UNKNOWN_REGION
from orderlens.functions import email_is_valid, is_missing, parse_date
from orderlens.functions.money import money_sum
from orderlens.operators.cleaning import (
    customers_before_dedup,
    dedup_latest,
    region_is_filled,
)


def _one_row_nulls(df: DataFrame, missing) -> DataFrame:
    """One row: the row count and, per column, how many values are missing."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing(F.col(c))).alias(c) for c in df.columns],
    )


def _table_report(name: str, raw: DataFrame, clean: DataFrame, tokens: list[str],
                  duplicates: bool) -> DataFrame:
    before = _one_row_nulls(raw, lambda c: is_missing(c, tokens))
    after = _one_row_nulls(clean, lambda c: c.isNull())
    # The cleaned side's counts are one struct from a single-row aggregate.
    after_row = after.select(F.struct(*after.columns)).scalar()
    both = before.select(
        *[F.col(c).alias(f"b_{c}") for c in before.columns],
        *[after_row.getField(c).alias(f"a_{c}") for c in after.columns],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"b_{c}").alias("nulls_before"),
            (F.col(f"a_{c}") if c in clean.columns else F.lit(None).cast("bigint")).alias("nulls_after"),
        )
        for c in raw.columns
    ]
    dup = (F.col("b__rows") - F.col("a__rows")) if duplicates else F.lit(0).cast("bigint")
    return both.select(
        F.lit(name).alias("table_name"),
        F.col("b__rows").alias("rows_before"),
        F.col("a__rows").alias("rows_after"),
        dup.alias("duplicates_removed"),
        F.inline(F.array(*rows)),
    ).select(
        "table_name", "column_name", "rows_before", "rows_after", "duplicates_removed",
        "nulls_before", "nulls_after",
    )


def cleaning_report(
    raw_customers: DataFrame, clean_customers: DataFrame,
    raw_orders: DataFrame, clean_orders: DataFrame,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Rows before and after, duplicates removed, and nulls before and after per raw column.

    A raw value is null before cleaning when it is null, empty or a missing
    token.  nulls_after is null for a column the clean table does not have.
    Dropped unidentified orders are not duplicates.
    """
    tokens = list(tokens)
    return _table_report("customers", raw_customers, clean_customers, tokens, True).unionByName(
        _table_report("orders", raw_orders, clean_orders, tokens, False)
    )


def _metrics(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row table of named counts into (metric, value) rows."""
    return row.select(
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names
        ]))
    )


def customer_counters(
    raw_customers: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, unknown: str = UNKNOWN_REGION
) -> DataFrame:
    """Customer cleaning counters as (metric, value) rows."""
    tokens = list(tokens)
    raw = raw_customers.withColumn(
        "_region_filled", region_is_filled(F.col("region"))
    ).withColumn(
        "_bad_date",
        ~is_missing(F.col("signup_date"), tokens) & parse_date(F.col("signup_date")).isNull(),
    )
    typed = customers_before_dedup(raw, tokens, unknown, keep=["_region_filled", "_bad_date"])
    before = typed.agg(
        F.count(F.lit(1)).alias("_raw_rows"),
        F.count_if("_bad_date").alias("customers_unparseable_dates"),
    )
    deduped = dedup_latest(typed.drop("_bad_date"))
    after = deduped.agg(
        F.count(F.lit(1)).alias("_clean_rows"),
        F.count_if(~email_is_valid("email")).alias("customers_invalid_emails"),
        F.count_if("_region_filled").alias("customers_regions_filled"),
    )
    after_row = after.select(F.struct(*after.columns)).scalar()
    both = before.select(
        "*", *[after_row.getField(c).alias(c) for c in after.columns]
    ).withColumn("customers_duplicates_removed", F.col("_raw_rows") - F.col("_clean_rows"))
    return _metrics(both, [
        "customers_duplicates_removed", "customers_invalid_emails",
        "customers_regions_filled", "customers_unparseable_dates",
    ])


def order_counters(raw_orders: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Order cleaning counters as (metric, value) rows."""
    tokens = list(tokens)
    dropped = is_missing(F.col("order_id"), tokens) & is_missing(F.col("customer_id"), tokens)
    kept = ~dropped
    row = raw_orders.agg(
        F.count_if(dropped).alias("orders_dropped"),
        F.count_if(kept & is_missing(F.col("amount"), tokens)).alias("orders_amounts_missing"),
        F.count_if(
            kept & ~is_missing(F.col("order_date"), tokens) & parse_date(F.col("order_date")).isNull()
        ).alias("orders_unparseable_dates"),
        F.lit(0).alias("orders_duplicates_removed"),
    )
    return _metrics(row, [
        "orders_dropped", "orders_amounts_missing", "orders_unparseable_dates",
        "orders_duplicates_removed",
    ])


def cleaning_counters(
    raw_customers: DataFrame, raw_orders: DataFrame,
    tokens: Iterable[str] = MISSING_TOKENS, unknown: str = UNKNOWN_REGION,
) -> DataFrame:
    """What cleaning did, as (metric, value) rows.

    Each figure is taken at the step that defines it: unparseable signup
    dates before deduplication, invalid emails and filled regions after it,
    missing amounts on kept orders before junk text is coerced (junk is not
    counted as missing).
    """
    return customer_counters(raw_customers, tokens, unknown).unionByName(
        order_counters(raw_orders, tokens)
    )


def unmatched_audit(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row: orders with no customer name, and orders with no catalogue product.

    The counts equal those of the report joins (an order matching a nameless
    customer counts as unmatched).  Orders are first counted per key, so a key
    with very many orders is one row when it is looked up.
    """
    def unmatched(key: str, right: DataFrame, right_key: str) -> F.Column:
        counts = orders.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        known = right.select(F.col(right_key).alias("_known"))
        left_over = counts.join(known, counts["_key"].eqNullSafe(known["_known"]), "left_anti")
        return left_over.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()

    named = customers.where(F.col("name").isNotNull())
    return orders.sparkSession.range(1).select(
        unmatched("customer_id", named, "customer_id").alias("missing_customers"),
        unmatched("product", products, "product_name").alias("missing_products"),
    )


def unmatched_order_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows (all statuses) that found no customer name or no catalogue product."""
    flagged = enriched.select(
        "order_id", "customer_id", "product", "status", "order_date", "amount",
        F.col("name").isNull().alias("missing_customer"),
        F.col("product_name").isNull().alias("missing_product"),
    )
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def report_totals_reconciliation(completed: DataFrame) -> DataFrame:
    """Rows and revenue each report covers and loses, from the same completed rows.

    monthly_revenue needs a month, category_performance a category and
    regional_analysis a region; 'all' covers every row.
    """
    keys = {
        "monthly_revenue": F.col("order_year_month").isNotNull(),
        "category_performance": F.col("category").isNotNull(),
        "regional_analysis": F.col("region").isNotNull(),
        "all": F.lit(True),
    }
    amount = F.col("amount")
    aggs = []
    for name, cond in keys.items():
        aggs += [
            F.count_if(cond).alias(f"{name}_rows"),
            money_sum(F.when(cond, amount)).alias(f"{name}_revenue"),
            F.count_if(~cond).alias(f"{name}_lost_rows"),
            money_sum(F.when(~cond, amount)).alias(f"{name}_lost_revenue"),
        ]
    row = completed.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("report"),
            F.col(f"{name}_rows").alias("covered_rows"),
            F.col(f"{name}_revenue").alias("covered_revenue"),
            F.col(f"{name}_lost_rows").alias("lost_rows"),
            F.col(f"{name}_lost_revenue").alias("lost_revenue"),
        )
        for name in keys
    ])))
