"""Cleaning of the raw customer and order extracts.

Raw tables hold text only.  Cleaning types them, removes what cannot be
identified, keeps one customer record per id and fills missing amounts.  All
operators are lazy ``DataFrame -> DataFrame`` functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import MISSING_TEXT_TOKENS, MISSING_TOKENS, UNKNOWN_REGION
from orderlens.functions import (
    clean_text,
    email_is_valid,
    is_missing,
    normalize_email,
    normalize_status,
    null_if_missing,
    parse_amount,
    parse_date,
    region_or_unknown,
    strip_outer,
    year_month,
)
from orderlens.operators.enrich import small_enough_to_broadcast, spread_null_key
from orderlens.operators.medians import group_and_global_medians, value_histogram
from orderlens.plans.store import Scratch, staged

CLEAN_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "region", "signup_date", "is_valid_email"]
CLEAN_ORDER_COLUMNS = [
    "order_id", "customer_id", "product", "amount", "order_date", "status", "order_year_month",
]


def blank_to_null(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Empty text and missing tokens become null in the given (default: all string) columns."""
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    cols = set(columns)
    return df.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def trim_text(
    df: DataFrame, columns: Sequence[str] = ("name", "region"), tokens: Iterable[str] = MISSING_TEXT_TOKENS
) -> DataFrame:
    """Missing tokens become null, then outer Unicode white space is stripped.

    Text that is all white space becomes empty text; :func:`blank_to_null`
    turns it into null.
    """
    tokens = list(tokens)
    cols = set(columns)
    return df.select(
        *[
            strip_outer(null_if_missing(F.col(c), tokens)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def drop_unidentified(
    df: DataFrame, id_columns: Sequence[str] = ("order_id", "customer_id"),
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Drop rows where every id column is missing; a row missing only some stays."""
    tokens = list(tokens)
    all_missing = None
    for c in id_columns:
        m = is_missing(F.col(c), tokens)
        all_missing = m if all_missing is None else all_missing & m
    return df.where(~all_missing)


def latest_per_key(
    df: DataFrame, key: str, date: str, tie_columns: Sequence[str]
) -> DataFrame:
    """One row per ``key`` (null keys form one group): the latest ``date``.

    Null dates rank last; rows tied on the date are ordered by ``tie_columns``
    ascending by code point, nulls last, and the first wins, so exact copies
    collapse and the result does not depend on row order or partitioning.

    This is a plain aggregation (minimum of a sort-key struct), so Spark
    combines rows map-side before the shuffle and a hot key never gathers all
    its rows in one task.
    """
    payload = [c for c in df.columns if c not in (key, date, *tie_columns)]
    sort_key = [
        F.col(date).isNull().alias("_date_null"),
        (-F.unix_date(F.col(date))).alias("_neg_date"),
    ]
    for c in tie_columns:
        sort_key += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    sort_key += [F.col(date).alias(date)] + [F.col(c).alias(c) for c in payload]
    best = df.groupBy(key).agg(F.min(F.struct(*sort_key)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


def region_is_filled(c, tokens: Iterable[str] = MISSING_TEXT_TOKENS):
    """True when a raw region is missing before or after stripping, so it becomes the default."""
    tokens = list(tokens)
    return is_missing(c, tokens) | is_missing(strip_outer(c), tokens)


def customers_before_dedup(
    df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, unknown: str = UNKNOWN_REGION,
    keep: Sequence[str] = (), text_tokens: Iterable[str] = MISSING_TEXT_TOKENS,
) -> DataFrame:
    """Typed customer rows with every clean_customers rule except deduplication.

    ``text_tokens`` are missing in name, email and region, ``tokens`` elsewhere.
    Columns named in ``keep`` are carried through unchanged after the five
    customer columns.
    """
    tokens, text_tokens = list(tokens), list(text_tokens)
    return df.select(
        null_if_missing("customer_id", tokens).alias("customer_id"),
        clean_text("name", text_tokens).alias("name"),
        normalize_email("email", text_tokens).alias("email"),
        region_or_unknown("region", text_tokens, unknown).alias("region"),
        parse_date(null_if_missing("signup_date", tokens)).alias("signup_date"),
        *[F.col(c) for c in keep],
    )


def dedup_latest(df: DataFrame) -> DataFrame:
    """Keep, per customer_id, the record with the latest signup_date (see :func:`latest_per_key`)."""
    return latest_per_key(df, "customer_id", "signup_date", ("name", "email", "region"))


def clean_customers(
    df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, unknown: str = UNKNOWN_REGION
) -> DataFrame:
    """One typed row per customer_id with an email validity flag.

    Missing tokens are null; name and region are stripped; signup_date is
    parsed; the latest record per id wins; email is lower-cased and stripped
    and flagged; a missing region becomes ``unknown``.  Ids are not trimmed.
    """
    deduped = dedup_latest(customers_before_dedup(df, tokens, unknown))
    return deduped.withColumn("is_valid_email", email_is_valid("email")).select(
        *CLEAN_CUSTOMER_COLUMNS
    )


def typed_orders(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Kept order rows with typed columns and the amount not yet imputed.

    Columns: order_id, customer_id, product, amount_text, amount, order_date,
    status.  amount is null where the text is missing or junk.
    """
    tokens = list(tokens)
    kept = drop_unidentified(df, tokens=tokens)
    return kept.select(
        null_if_missing("order_id", tokens).alias("order_id"),
        null_if_missing("customer_id", tokens).alias("customer_id"),
        null_if_missing("product", tokens).alias("product"),
        null_if_missing("amount", tokens).alias("amount_text"),
        parse_amount(null_if_missing("amount", tokens)).alias("amount"),
        parse_date(null_if_missing("order_date", tokens)).alias("order_date"),
        normalize_status(null_if_missing("status", tokens)).alias("status"),
    )


class AmountMedians(NamedTuple):
    """What missing amounts are filled with: (product, group_median), written once, and the overall median."""

    by_product: DataFrame
    overall: float | None


def amount_medians(counts: DataFrame, keep_ungrouped: bool = False) -> AmountMedians:
    """Exact medians from a histogram of amounts per product (see :func:`value_histogram`).

    Both are written in one job, as the overall median builds on the others.
    """
    few = small_enough_to_broadcast(counts.select("product").distinct())
    by_product, overall = group_and_global_medians(counts, "product", keep_ungrouped, few)
    by_product = by_product.where("product is not null and group_median is not null").select("product", "group_median")
    medians = staged(by_product.unionByName(overall.select(F.lit(None).cast("string").alias("product"), F.col("global_median").alias("group_median"))), "amount-medians")
    return AmountMedians(medians.where("product is not null"), medians.where("product is null").first()["group_median"])


def needs_amount(keep_ungrouped: bool = False) -> Column:
    """True for order rows whose amount is filled: it is missing, or the row has no product to belong to."""
    return F.col("amount").isNull() | (F.col("product").isNull() & F.lit(not keep_ungrouped))


def fill_amounts(rows: DataFrame, medians: AmountMedians, keep_ungrouped: bool = False, use_global: bool = True) -> DataFrame:
    """``rows`` with the amounts that :func:`needs_amount` marks replaced by medians.

    Few products have medians, so they are normally broadcast and the rows pass
    through once.  Where they are many, only the rows to fill are shuffled.
    """
    missing = needs_amount(keep_ungrouped)
    by_product = medians.by_product.withColumnRenamed("product", "_p")
    filled = F.coalesce("group_median", F.when(F.col("product").isNull() & F.lit(keep_ungrouped), F.col("amount")),
                        F.lit(medians.overall if use_global else None).cast("double"))
    if small_enough_to_broadcast(by_product):
        joined = rows.join(F.broadcast(by_product), missing & (F.col("product") == F.col("_p")), "left")
        return joined.withColumn("amount", F.when(missing, filled).otherwise(F.col("amount"))).select(*rows.columns)
    # Rows without a product would all hash to one reducer: their key is salted and matches none.
    fill = rows.where(missing).withColumn("_key", spread_null_key(F.col("product"), rows.columns))
    fill = fill.join(by_product, F.col("_key") == F.col("_p"), "left").withColumn("amount", filled)
    return rows.where(~missing).unionByName(fill.select(*rows.columns))


def impute_amounts(
    typed: DataFrame,
    keep_ungrouped: bool = False,
    use_global: bool = True,
) -> DataFrame:
    """Fill null amounts with the exact median of the same product, then the global median.

    Medians are taken over every row (all statuses, repeats counted).  With
    ``keep_ungrouped`` false, a row with no product loses even a present
    amount (it belongs to no product group) and takes the global median.  The
    global median covers all amounts after the product fill.

    The medians are computed when this is called, from the product and amount
    columns alone, and written as one small table.
    """
    scratch = Scratch("amount-counts")
    counts = scratch.staged(value_histogram(typed, "amount", ["product"]))
    medians = amount_medians(counts, keep_ungrouped)
    scratch.drop(counts)
    return fill_amounts(typed, medians, keep_ungrouped, use_global)


def finished_orders(imputed: DataFrame) -> DataFrame:
    """Typed rows with their amounts filled, in the columns of the cleaned order table."""
    return imputed.withColumn("order_year_month", year_month("order_date")).select(*CLEAN_ORDER_COLUMNS)


def clean_orders(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, keep_ungrouped: bool = False) -> DataFrame:
    """Typed order rows with imputed amounts, canonical statuses and a month key.

    Rows missing both ids are dropped; nothing is deduplicated.  Ids and
    product keep their raw text (missing tokens null).  Medians are computed when
    this is called (see :func:`impute_amounts`), the rows when the result is read.
    """
    return finished_orders(impute_amounts(typed_orders(df, tokens), keep_ungrouped=keep_ungrouped))
