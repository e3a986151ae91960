"""Exact medians from value histograms, without collecting any group.

A median needs the middle one or two values of a group.  Instead of buffering
a group's values in one task (which a hot product would overwhelm), the work
runs on a histogram of distinct values with their counts, which Spark builds
with map-side partial aggregation:

1. Values are put into coarse, order-preserving buckets (sign, decade and the
   first two significant digits).  Bucket counts are small; a running count
   over them per group finds the one or two buckets holding the middle ranks.
2. Only the distinct values of those buckets are ranked, again per group,
   to pick the middle values exactly.

Per-task work is bounded by the number of buckets of a group and the distinct
values of one bucket, not by group size.

All consumers read the same histogram.  Joins are null-safe and conditions
are applied inside aggregates rather than as filters on grouping keys, so the
optimizer adds no filter below the histogram and Spark reuses its exchange
instead of recomputing it for every consumer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "_v"
COUNT = "_n"
BUCKET = ["_b1", "_b2", "_b3"]


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts of each (``by``..., value) combination, null values included, with buckets."""
    return with_buckets(
        df.groupBy(*by, F.col(value).alias(VALUE)).agg(F.count(F.lit(1)).alias(COUNT))
    )


def with_buckets(hist: DataFrame) -> DataFrame:
    """``hist`` with three integer bucket columns whose order never contradicts the value order.

    NaN and null values get null buckets and are ignored by the medians.
    """
    v = F.when(~F.isnan(F.col(VALUE)), F.col(VALUE))
    a = F.abs(v)
    sign = F.signum(v).cast("int")
    decade = F.when(a > 0, F.greatest(F.floor(F.log10(a)), F.lit(-300)))  # smaller powers of ten round to zero
    lead = F.floor(a / F.pow(F.lit(10.0), decade - 1))
    return hist.select(
        "*",
        sign.alias("_b1"),
        F.when(sign < 0, -decade).when(sign > 0, decade).when(sign == 0, F.lit(0)).alias("_b2"),
        F.when(sign < 0, -lead).when(sign > 0, lead).when(sign == 0, F.lit(0)).alias("_b3"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _covers(start: Column, end: Column, rank: Column) -> Column:
    return (start < rank) & (end >= rank)


def _middle_buckets(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Buckets holding the lower and upper middle ranks of each group.

    ``bucket_counts`` has ``by``, the bucket columns and ``_bn``; rows with a
    null bucket (null values) carry no count toward the ranks, and their count
    is returned as the group's ``_missing``.
    """
    counted = F.when(F.col("_b1").isNotNull(), F.col("_bn"))
    running = Window.partitionBy(*by).orderBy(*BUCKET).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*by)
    ranked = (
        bucket_counts.withColumn("_end", F.sum(counted).over(running))
        .withColumn("_total", F.sum(counted).over(whole))
        .withColumn("_missing", F.sum(F.when(F.col("_b1").isNull(), F.col("_bn"))).over(whole))
        .withColumn("_start", F.col("_end") - counted)
        .withColumn("_lo", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_hi", F.floor(F.col("_total") / 2) + 1)
    )
    return ranked.where(
        _covers(F.col("_start"), F.col("_end"), F.col("_lo"))
        | _covers(F.col("_start"), F.col("_end"), F.col("_hi"))
    ).select(*by, *BUCKET, "_start", "_lo", "_hi", "_missing")


def _pick_middle(values: DataFrame, chosen: DataFrame, by: Sequence[str], out: str, few: bool = False) -> DataFrame:
    """Mean of the lower and upper middle values, ranking only the chosen buckets' values.

    With ``few`` the chosen buckets, at most two a group, are broadcast and the
    values not shuffled.  Returns ``by``, ``out`` and the group's ``_missing`` count.
    """
    keys = [*by, *BUCKET]
    c = chosen.select(*[F.col(k).alias(f"_c{k}") for k in keys], "_start", "_lo", "_hi", "_missing")
    c = F.broadcast(c) if few else c
    cond = None
    for k in keys:
        e = values[k].eqNullSafe(c[f"_c{k}"])
        cond = e if cond is None else cond & e
    joined = values.join(c, cond, "inner").select(
        *keys, VALUE, COUNT, "_start", "_lo", "_hi", "_missing"
    )
    if not by:  # groups share values, which are added up before one task ranks them
        joined = joined.groupBy(*[name for name in joined.columns if name != COUNT]).agg(F.sum(COUNT).alias(COUNT))
    within = Window.partitionBy(*keys).orderBy(VALUE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = joined.withColumn("_vend", F.col("_start") + F.sum(COUNT).over(within)).withColumn(
        "_vstart", F.col("_vend") - F.col(COUNT)
    )
    lo = F.max(F.when(_covers(F.col("_vstart"), F.col("_vend"), F.col("_lo")), F.col(VALUE)))
    hi = F.max(F.when(_covers(F.col("_vstart"), F.col("_vend"), F.col("_hi")), F.col(VALUE)))
    return ranked.groupBy(*by).agg(((lo + hi) / 2).alias(out), F.max("_missing").alias("_missing"))


def median_from_histogram(hist: DataFrame, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median per ``by`` group of a bucketed histogram (see :func:`value_histogram`).

    For an even count the median is the mean of the two middle values, as
    ``(a + b) / 2``.  Groups without values get no row (or, with no ``by``,
    one row holding null).
    """
    by = list(by)
    counts = hist.groupBy(*by, *BUCKET).agg(F.sum(COUNT).alias("_bn"))
    chosen = _middle_buckets(counts, by)
    return _pick_middle(hist, chosen, by, out).drop("_missing")


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``by`` group (a one-row table when ``by`` is empty)."""
    # Without ``by`` the final aggregate is global, so there is always one row.
    return median_from_histogram(value_histogram(df, value, by), by, out)


def group_and_global_medians(
    hist: DataFrame, group: str, keep_ungrouped: bool, few_groups: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Per-group medians and the one-row median after the group fill.

    ``hist`` is a bucketed histogram over (group, value) that includes null
    values (their count is the group's number of missing values).  The global
    median covers every present value of a non-null group (or of every row
    with ``keep_ungrouped``) plus, for each group with a median, its median
    counted once per missing value.  The per-group table has columns
    ``group``, ``group_median`` and ``_missing``; it may hold a row for the
    null group, which callers ignore.  ``few_groups`` says that two rows a group
    are small enough to broadcast.
    """
    counts = hist.groupBy(group, *BUCKET).agg(F.sum(COUNT).alias("_bn"))
    group_median = _pick_middle(hist, _middle_buckets(counts, [group]), [group], "group_median", few_groups)

    # A null group is no group: its missing values take the global median, so
    # they add no fill values.
    fills = with_buckets(
        group_median.select(
            F.col("group_median").alias(VALUE),
            F.when(F.col(group).isNotNull() & (F.col("_missing") > 0), F.col("_missing")).alias(COUNT),
        )
    ).select(VALUE, COUNT, *BUCKET)

    in_global = F.lit(True) if keep_ungrouped else F.col(group).isNotNull()
    global_counts = (
        counts.select(*BUCKET, F.when(in_global & F.col("_b1").isNotNull(), F.col("_bn")).alias("_bn"))
        .unionByName(fills.select(*BUCKET, F.col(COUNT).alias("_bn")))
        .groupBy(*BUCKET)
        .agg(F.sum("_bn").alias("_bn"))
    )
    chosen = _middle_buckets(global_counts, [])
    global_values = hist.select(
        VALUE, F.when(in_global, F.col(COUNT)).alias(COUNT), *BUCKET
    ).unionByName(fills)
    # A global aggregate: exactly one row, null when there are no values.
    global_median = _pick_middle(global_values, chosen, [], "global_median", few=True).drop("_missing")
    return group_median, global_median
