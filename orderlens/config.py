"""Defaults shared by the whole library.

Each value here is a parameter default of some operator; callers may pass
their own.  The values are the ones the retail extracts are written with.
"""

from __future__ import annotations

# Text that the extracts use for "no value"; a field equal to one of these
# (exactly, case and spacing included) or empty is treated as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "null", "NULL", "None", "nan", "NaN", "#N/A", "<NA>",
)

# What counts as "no value" in customer names, emails and regions, and in every
# column of an extract that comes as a CSV file.
MISSING_TEXT_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Accepted spellings (after stripping and lower-casing) of the four order
# statuses.
STATUS_SPELLINGS: dict[str, tuple[str, ...]] = {
    "completed": ("completed", "complete", "done"),
    "pending": ("pending", "in progress", "waiting"),
    "cancelled": ("cancelled", "canceled", "cancel"),
    "refunded": ("refunded", "refund", "money back"),
}

# Date layouts tried in order; the first that fits wins.  Each pair is a
# regular expression the whole text must match and the Spark datetime pattern
# that reads it.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
)

# Region given to customers whose region is missing.
UNKNOWN_REGION = "Unknown"

# Size of the top-customer leaderboard.
TOP_K = 10

# A customer is churned without a completed order in this many days before
# the latest order date in the data.
CHURN_DAYS = 90

# Headers of landed CSV files; the header decides a file's kind.
ORDER_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "product", "amount", "order_date", "status",
)
CUSTOMER_COLUMNS: tuple[str, ...] = (
    "customer_id", "name", "email", "region", "signup_date",
)
PRODUCT_COLUMNS: tuple[str, ...] = ("product_id", "product_name", "category", "unit_price")

# Names of the four stored reports.
REPORT_NAMES: tuple[str, ...] = (
    "monthly_revenue", "top_customers", "category_performance", "regional_analysis",
)

# Largest catalogue, in rows, that joins broadcast; a bigger one shuffles.
BROADCAST_MAX_ROWS = 200_000

# A join key with this share of the rows is hot: its rows are dealt over so many
# parts instead of going to one task.
HOT_SHARE = 1 / 64
SPREAD = 1024
