"""Joining cleaned orders with customers and the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import BROADCAST_MAX_ROWS, HOT_SHARE, SPREAD

CUSTOMER_DETAIL_COLUMNS = ["name", "email", "region", "signup_date", "is_valid_email"]
CATALOGUE_COLUMNS = ["product_id", "product_name", "category", "unit_price"]
COMPLETED_COLUMNS = [
    "order_id", "customer_id", "product", "amount", "order_date", "order_year_month",
    "name", "region", "category",
]


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    table.  Used before broadcasting a side whose size is not fixed.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def spread_null_key(key: F.Column, row: list[str], buckets: int = 1024) -> F.Column:
    """``key``, or for a null key a salt that matches no real key.

    Rows with a null join key would all hash to one reducer.  The salt is a
    hash of the row's columns, so it is deterministic (a retried task gets the
    same value), spreads such rows over ``buckets`` keys, and starts with the
    NUL character, which no id contains.
    """
    salt = F.concat(F.lit("\u0000"), (F.abs(F.xxhash64(*row)) % buckets).cast("string"))
    return F.coalesce(key, salt)


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> Column:
    """The keys that each hold at least ``share`` of the rows, as an array in a scalar subquery.

    Found with a frequent-items sketch: one pass over one column and a few
    kilobytes from each task.  At most ``1 / share`` keys can be that frequent and
    none of them is missed; a key just below the share may be among them.
    """
    most = int(1 / share)
    found = df.agg(F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(64 * most)).alias("top"), F.count(F.lit(1)).alias("n"))
    frequent = F.filter("top", lambda item: item["count"] >= F.col("n") * share)
    return found.select(F.transform(frequent, lambda item: item["item"])).scalar()


def spread_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread: int = SPREAD) -> DataFrame:
    """Null-safe left join of two tables whose hot left keys don't gather in one task.

    Left rows with a hot or null key are dealt over ``spread`` parts by a hash of
    the row, so a task that runs again deals them alike, and right rows with such a
    key are copied to every part.  All other rows are in part 0.  Each pair of
    rows still meets exactly once.
    """
    hot = hot_keys(left, left_key)
    is_spread = lambda key: F.col(key).isNull() | F.coalesce(F.array_contains(hot, F.col(key)), F.lit(False))
    part = F.when(is_spread(left_key), F.pmod(F.xxhash64(*left.columns), F.lit(spread)).cast("int")).otherwise(0)
    parts = F.when(is_spread(right_key), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    dealt, copied = left.withColumn("_part", part), right.withColumn("_right_part", F.explode(parts))
    return dealt.join(
        copied, dealt[left_key].eqNullSafe(copied[right_key]) & (dealt["_part"] == copied["_right_part"]), "left"
    ).drop("_part", "_right_part")


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of cleaned orders to cleaned customers on customer_id.

    The match is exact and null-safe: an order without a customer id matches
    the cleaned customer whose id is null, if any.  Customers hold one row per
    id, so every order row appears exactly once.  Orders of customers who have
    a large share of them are spread (see :func:`spread_left_join`).
    """
    c = customers.select(F.col("customer_id").alias("_cid"), *CUSTOMER_DETAIL_COLUMNS)
    return spread_left_join(orders, c, "customer_id", "_cid").select(*orders.columns, *CUSTOMER_DETAIL_COLUMNS)


def join_products(
    orders: DataFrame, products: DataFrame, broadcast_catalogue: bool | None = None
) -> DataFrame:
    """Left join to the uncleaned catalogue on product = product_name, exact and case-sensitive.

    A name listed twice doubles its orders; an order matching nothing (or
    with no product) appears once with null catalogue columns.  The
    catalogue is broadcast when ``broadcast_catalogue`` is true; when it is
    None its size is checked first (a catalogue is small and grows slowly,
    but that is checked rather than assumed).  A larger one is shuffled, and
    orders of products that have a large share of them are spread.
    """
    p = products.select(*CATALOGUE_COLUMNS)
    if broadcast_catalogue is None:
        broadcast_catalogue = small_enough_to_broadcast(p)
    if broadcast_catalogue:
        joined = orders.join(F.broadcast(p), orders["product"].eqNullSafe(p["product_name"]), "left")
    else:
        joined = spread_left_join(orders, p, "product", "product_name")
    return joined.select(*orders.columns, *CATALOGUE_COLUMNS)


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame,
    broadcast_catalogue: bool | None = None,
) -> DataFrame:
    """Cleaned orders with customer name and region and the catalogue columns."""
    with_customers = join_customers(orders, customers).select(
        *orders.columns, "name", "region"
    )
    return join_products(with_customers, products, broadcast_catalogue)


def completed_orders(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose status is exactly 'completed'; refunds are not subtracted."""
    return enriched.where(F.col("status") == "completed").select(*COMPLETED_COLUMNS)
