"""Approximate variants for very large volumes: bounded-memory medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a sketch whose rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def impute_amounts_approx(typed: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Fill null amounts from approximate per-product medians, then an approximate global median.

    Same rows and rules as the exact fill with ``keep_ungrouped`` false: a
    row without a product takes the global median.  Each median is a value of
    the data whose rank is within ``n / accuracy`` of the middle rank, and
    every sketch has a fixed size, so a huge product costs bounded memory.
    """
    product_median = (
        typed.where(F.col("product").isNotNull() & F.col("amount").isNotNull())
        .groupBy("product")
        .agg(F.percentile_approx("amount", 0.5, accuracy).alias("product_median"))
    )
    needs_fill = F.col("amount").isNull() | F.col("product").isNull()
    keep = typed.where(~needs_fill)
    filled = (
        typed.where(needs_fill)
        .join(product_median, "product", "left")
        .withColumn(
            "amount",
            F.when(F.col("product").isNull(), F.lit(None).cast("double")).otherwise(
                F.col("product_median")
            ),
        )
        .select(*typed.columns)
    )
    after_product = keep.unionByName(filled)
    global_median = after_product.agg(F.percentile_approx("amount", 0.5, accuracy)).scalar()
    return after_product.withColumn(
        "amount", F.coalesce(F.col("amount"), global_median)
    ).select(*typed.columns)
