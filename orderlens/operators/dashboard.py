"""Queries the dashboard runs over the stored reports.

They filter, search, re-sort and total small report tables; each takes a
report DataFrame and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum

SORT_KEYS = ("name", "region", "total_spend", "churned")


def revenue_range(monthly: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Monthly rows with start <= order_year_month <= end, compared as plain text.

    A null or empty bound is no bound; bounds are not validated, so
    '2023-01-15' as start excludes 2023-01 and '2023' as end excludes 2023.
    """
    out = monthly
    if start:
        out = out.where(F.col("order_year_month") >= F.lit(start))
    if end:
        out = out.where(F.col("order_year_month") <= F.lit(end))
    return out


def customer_search(top: DataFrame, term: str | None = None) -> DataFrame:
    """Leaderboard rows whose name contains ``term`` ignoring case, as a literal substring.

    Only the leaderboard's rows are searched.  A null or empty term returns
    them all; the term is not trimmed.
    """
    if not term:
        return top
    return top.where(F.lower(F.col("name")).contains(F.lower(F.lit(term))))


def leaderboard_sort(top: DataFrame, sort_key: str = "total_spend", direction: str | None = None) -> DataFrame:
    """Re-sort the leaderboard by one column, numbering the result from 1 in ``position``.

    total_spend compares as a number (default descending); the other keys as
    lower-cased text (default ascending), churned as 'true'/'false'.  Rows
    equal on the key keep leaderboard order: total_spend descending, then
    customer_id.
    """
    if sort_key not in SORT_KEYS:
        raise ValueError(f"unknown sort key {sort_key!r}; expected one of {SORT_KEYS}")
    if direction is None:
        direction = "desc" if sort_key == "total_spend" else "asc"
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown direction {direction!r}; expected 'asc' or 'desc'")
    key = F.col(sort_key) if sort_key == "total_spend" else F.lower(F.col(sort_key).cast("string"))
    key = key.asc_nulls_first() if direction == "asc" else key.desc_nulls_last()
    # The leaderboard is at most a handful of rows, so one ordered window is fine.
    order = Window.orderBy(key, F.desc("total_spend"), F.asc("customer_id"))
    return top.select(F.row_number().over(order).alias("position"), *top.columns).orderBy("position")


def kpi_totals(monthly: DataFrame, regional: DataFrame, category: DataFrame) -> DataFrame:
    """Headline totals taken from the reports themselves; empty reports give 0."""
    return monthly.agg(money_sum("total_revenue").alias("total_revenue")).select(
        "total_revenue",
        regional.agg(F.coalesce(F.sum("num_customers"), F.lit(0)).cast("bigint")).scalar()
        .alias("total_customers"),
        regional.agg(F.coalesce(F.sum("num_orders"), F.lit(0)).cast("bigint")).scalar()
        .alias("total_orders"),
        category.agg(F.count(F.lit(1))).scalar().alias("total_categories"),
    )


def month_bounds(monthly: DataFrame) -> DataFrame:
    """First and last month of the revenue report; '' for both when it is empty."""
    return monthly.agg(
        F.coalesce(F.min("order_year_month"), F.lit("")).alias("min_month"),
        F.coalesce(F.max("order_year_month"), F.lit("")).alias("max_month"),
    )


def json_records(report: DataFrame) -> DataFrame:
    """One JSON object per report row in ``record``; null fields keep their key."""
    return report.select(
        F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("record")
    )


def report_records(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, record) rows for several named reports."""
    out = None
    for name, df in reports.items():
        part = json_records(df).select(F.lit(name).alias("report"), "record")
        out = part if out is None else out.unionByName(part)
    return out
