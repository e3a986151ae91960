"""Declared types of the raw, cleaned and report tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _B, _DT = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _struct(("customer_id", _S), ("name", _S), ("email", _S), ("region", _S), ("signup_date", _S))
RAW_ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("product", _S), ("amount", _S), ("order_date", _S), ("status", _S)
)
PRODUCTS = _struct(("product_id", _S), ("product_name", _S), ("category", _S), ("unit_price", _D))
CLEAN_CUSTOMERS = _struct(
    ("customer_id", _S), ("name", _S), ("email", _S), ("region", _S), ("signup_date", _DT),
    ("is_valid_email", _B),
)
CLEAN_ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("product", _S), ("amount", _D), ("order_date", _DT),
    ("status", _S), ("order_year_month", _S),
)
MONTHLY_REVENUE = _struct(("order_year_month", _S), ("total_revenue", _D))
TOP_CUSTOMERS = _struct(
    ("customer_id", _S), ("name", _S), ("region", _S), ("total_spend", _D), ("churned", _B)
)
CATEGORY_PERFORMANCE = _struct(
    ("category", _S), ("total_revenue", _D), ("avg_order_value", _D), ("num_orders", _L)
)
REGIONAL_ANALYSIS = _struct(
    ("region", _S), ("num_customers", _L), ("num_orders", _L), ("total_revenue", _D),
    ("avg_revenue_per_customer", _D),
)

REPORTS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "category_performance": CATEGORY_PERFORMANCE,
    "regional_analysis": REGIONAL_ANALYSIS,
}
