"""Reference SQL for the queries, written for DuckDB over the same tables.

Each constant states in plain SQL what one query of :mod:`orderlens.queries`
returns, with the tables registered as views under their own names
(``customers_raw``, ``orders_raw``, ``products``, ``landing_files``,
``landing_lines``).  The tests run them on DuckDB and compare the results with
the Spark queries.  They are written for clarity, not speed: medians sort
whole lists and deduplication uses windows.
"""

from __future__ import annotations

_TOKENS = "'', 'NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN', '#N/A', '<NA>'"
# Missing in names, emails and regions; the second list is for lower-cased text.
_TEXT_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', "
    "'#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_LOWER_TOKENS = (
    "'', 'na', 'n/a', 'null', 'none', 'nan', '-nan', '<na>', '#n/a', '#n/a n/a', '#na', "
    "'1.#ind', '-1.#ind', '1.#qnan', '-1.#qnan'"
)
# The white space set of orderlens.functions.text.WHITE_SPACE as an RE2 character class.
_WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _missing(x: str, tokens: str = _TOKENS) -> str:
    return f"({x} IS NULL OR {x} IN ({tokens}))"


def _m(x: str, tokens: str = _TOKENS) -> str:
    return f"(CASE WHEN {_missing(x, tokens)} THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END)"
    )


def _amount(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DOUBLE) END)"
    )


def _status(x: str) -> str:
    k = f"lower({_strip(x)})"
    return (
        f"(CASE WHEN {k} IN ('completed', 'complete', 'done') THEN 'completed' "
        f"WHEN {k} IN ('pending', 'in progress', 'waiting') THEN 'pending' "
        f"WHEN {k} IN ('cancelled', 'canceled', 'cancel') THEN 'cancelled' "
        f"WHEN {k} IN ('refunded', 'refund', 'money back') THEN 'refunded' END)"
    )


def _email(x: str) -> str:
    return _m(_strip(f"lower({x})"), _LOWER_TOKENS)


def _region(x: str) -> str:
    return f"COALESCE({_m(_strip(_m(x, _TEXT_TOKENS)), _TEXT_TOKENS)}, 'Unknown')"


def _name(x: str) -> str:
    return f"NULLIF({_strip(_m(x, _TEXT_TOKENS))}, '')"


def _msum(x: str) -> str:
    """Exact money total: decimal sum converted to double; plain sum if a value overflows; 0 if none."""
    d = f"TRY_CAST({x} AS DECIMAL(38,6))"
    return (
        f"COALESCE(CASE WHEN count(*) FILTER (WHERE ({x}) IS NOT NULL AND {d} IS NULL) > 0 "
        f"THEN sum({x}) ELSE CAST(sum({d}) AS DOUBLE) END, 0)"
    )


def _median(x: str) -> str:
    """Exact median of x over the group, the mean of the two middle values for an even count."""
    lst = f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"
    n = f"count({x})"
    return f"(({lst})[({n} + 1) // 2] + ({lst})[{n} // 2 + 1]) / 2"


CUSTOMERS_TYPED_CTE = f"""
customers_typed AS (
  SELECT {_m('customer_id')} AS customer_id,
         {_name('name')} AS name,
         {_email('email')} AS email,
         {_region('region')} AS region,
         {_date(_m('signup_date'))} AS signup_date
  FROM customers_raw
)"""

CLEAN_CUSTOMERS_CTE = CUSTOMERS_TYPED_CTE + """,
customers_clean AS (
  SELECT customer_id, name, email, region, signup_date,
         COALESCE(contains(email, '@') AND contains(email, '.'), false) AS is_valid_email
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST,
               region ASC NULLS LAST) AS rn
    FROM customers_typed)
  WHERE rn = 1
)"""

ORDERS_TYPED_CTE = f"""
orders_typed AS (
  SELECT {_m('order_id')} AS order_id,
         {_m('customer_id')} AS customer_id,
         {_m('product')} AS product,
         {_amount(_m('amount'))} AS amount0,
         {_date(_m('order_date'))} AS order_date,
         {_status(_m('status'))} AS status
  FROM orders_raw
  WHERE NOT ({_missing('order_id')} AND {_missing('customer_id')})
)"""

CLEAN_ORDERS_CTE = ORDERS_TYPED_CTE + f""",
product_medians AS (
  SELECT product, {_median('amount0')} AS med
  FROM orders_typed WHERE product IS NOT NULL GROUP BY product
),
orders_group_filled AS (
  SELECT o.*, CASE WHEN o.product IS NULL THEN NULL ELSE COALESCE(o.amount0, p.med) END AS amount1
  FROM orders_typed o LEFT JOIN product_medians p ON o.product = p.product
),
global_median AS (SELECT {_median('amount1')} AS gmed FROM orders_group_filled),
orders_clean AS (
  SELECT order_id, customer_id, product, COALESCE(amount1, gmed) AS amount, order_date, status,
         strftime(order_date, '%Y-%m') AS order_year_month
  FROM orders_group_filled CROSS JOIN global_median
)"""

ENRICHED_CTE = CLEAN_CUSTOMERS_CTE + "," + CLEAN_ORDERS_CTE + f""",
enriched AS (
  SELECT o.order_id, o.customer_id, o.product, o.amount, o.order_date, o.status, o.order_year_month,
         c.name, c.region, p.product_id, p.product_name, p.category, p.unit_price
  FROM orders_clean o
  LEFT JOIN customers_clean c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN products p ON o.product IS NOT DISTINCT FROM p.product_name
),
completed AS (
  SELECT order_id, customer_id, product, amount, order_date, order_year_month, name, region, category
  FROM enriched WHERE status = 'completed'
),
cutoff AS (
  SELECT max(order_date) AS latest_date, CAST(max(order_date) - INTERVAL 90 DAY AS DATE) AS cutoff_date
  FROM orders_clean
),
active AS (
  SELECT DISTINCT customer_id FROM completed, cutoff
  WHERE customer_id IS NOT NULL AND order_date >= cutoff_date
),
spend AS (
  SELECT customer_id, name, region, {_msum('amount')} AS total_spend
  FROM completed
  WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
  GROUP BY customer_id, name, region
),
monthly AS (
  SELECT order_year_month, {_msum('amount')} AS total_revenue
  FROM completed WHERE order_year_month IS NOT NULL GROUP BY order_year_month
),
category AS (
  SELECT category, {_msum('amount')} AS total_revenue,
         {_msum('amount')} / count(amount) AS avg_order_value,
         CAST(count(amount) AS BIGINT) AS num_orders
  FROM completed WHERE category IS NOT NULL GROUP BY category
),
regional AS (
  SELECT region, CAST(count(DISTINCT customer_id) AS BIGINT) AS num_customers,
         CAST(count(order_id) AS BIGINT) AS num_orders,
         {_msum('amount')} AS total_revenue,
         CASE WHEN count(DISTINCT customer_id) > 0
              THEN {_msum('amount')} / count(DISTINCT customer_id) END AS avg_revenue_per_customer
  FROM completed WHERE region IS NOT NULL GROUP BY region
),
top AS (
  SELECT s.customer_id, s.name, s.region, s.total_spend,
         s.customer_id NOT IN (SELECT customer_id FROM active) AS churned
  FROM spend s ORDER BY s.total_spend DESC, s.customer_id LIMIT 10
)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


_RAW_ORDER_COLS = ["order_id", "customer_id", "product", "amount", "order_date", "status"]

TRIM_TEXT_SQL = f"""
SELECT customer_id, {_strip(_m('name', _TEXT_TOKENS))} AS name, {_strip(_m('region', _TEXT_TOKENS))} AS region
FROM customers_raw"""

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(f"{_m(c)} AS {c}" for c in _RAW_ORDER_COLS) + " FROM orders_raw"

PARSE_DATES_SQL = f"SELECT order_date AS order_date_text, {_date(_m('order_date'))} AS order_date FROM orders_raw"

NORMALIZE_EMAIL_SQL = f"SELECT {_m('customer_id')} AS customer_id, {_email('email')} AS email FROM customers_raw"

FLAG_VALID_EMAIL_SQL = f"""
SELECT customer_id, email, COALESCE(contains(email, '@') AND contains(email, '.'), false) AS is_valid_email
FROM ({NORMALIZE_EMAIL_SQL})"""

FILL_REGION_SQL = f"SELECT {_m('customer_id')} AS customer_id, {_region('region')} AS region FROM customers_raw"

COERCE_AMOUNT_SQL = f"SELECT amount AS amount_text, {_amount(_m('amount'))} AS amount FROM orders_raw"

NORMALIZE_STATUS_SQL = f"SELECT status AS status_text, {_status(_m('status'))} AS status FROM orders_raw"

YEAR_MONTH_SQL = f"""
SELECT order_date, strftime(order_date, '%Y-%m') AS order_year_month
FROM (SELECT {_date(_m('order_date'))} AS order_date FROM orders_raw)"""

DROP_UNIDENTIFIED_SQL = BLANK_TO_NULL_SQL + f"""
WHERE NOT ({_missing('order_id')} AND {_missing('customer_id')})"""

CLEAN_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS_CTE, "SELECT * FROM customers_clean")
DEDUP_LATEST_SQL = CLEAN_CUSTOMERS_SQL
CLEAN_ORDERS_SQL = _with(CLEAN_ORDERS_CTE, "SELECT * FROM orders_clean")

IMPUTE_GROUP_MEDIAN_SQL = _with(
    CLEAN_ORDERS_CTE, "SELECT order_id, customer_id, product, amount1 AS amount FROM orders_group_filled"
)
IMPUTE_GLOBAL_MEDIAN_SQL = _with(
    CLEAN_ORDERS_CTE, "SELECT order_id, customer_id, product, amount FROM orders_clean"
)

JOIN_CUSTOMERS_SQL = _with(CLEAN_CUSTOMERS_CTE + "," + CLEAN_ORDERS_CTE, """
SELECT o.*, c.name, c.email, c.region, c.signup_date, c.is_valid_email
FROM orders_clean o LEFT JOIN customers_clean c ON o.customer_id IS NOT DISTINCT FROM c.customer_id""")

JOIN_PRODUCTS_SQL = _with(ENRICHED_CTE, "SELECT * FROM enriched")
COMPLETED_ORDERS_SQL = _with(ENRICHED_CTE, "SELECT * FROM completed")
MONTHLY_REVENUE_SQL = _with(ENRICHED_CTE, "SELECT * FROM monthly ORDER BY order_year_month")
CUSTOMER_SPEND_SQL = _with(ENRICHED_CTE, "SELECT * FROM spend")
CATEGORY_PERFORMANCE_SQL = _with(ENRICHED_CTE, "SELECT * FROM category ORDER BY category")
REGIONAL_ANALYSIS_SQL = _with(ENRICHED_CTE, "SELECT * FROM regional ORDER BY region")
REVENUE_DRILLDOWN_SQL = _with(ENRICHED_CTE, f"""
SELECT GROUPING(order_year_month) = 0 AS by_month, GROUPING(category) = 0 AS by_category,
       GROUPING(region) = 0 AS by_region, order_year_month, category, region,
       {_msum('amount')} AS total_revenue, count(order_id) AS num_orders,
       count(DISTINCT customer_id) AS num_customers
FROM completed GROUP BY CUBE (order_year_month, category, region)""")
CHURN_CUTOFF_SQL = _with(ENRICHED_CTE, "SELECT * FROM cutoff")
ACTIVE_CUSTOMERS_SQL = _with(ENRICHED_CTE, "SELECT * FROM active")
CHURN_FLAG_SQL = _with(ENRICHED_CTE, """
SELECT s.*, s.customer_id NOT IN (SELECT customer_id FROM active) AS churned FROM spend s""")
TOP_CUSTOMERS_SQL = _with(ENRICHED_CTE, "SELECT * FROM top ORDER BY total_spend DESC, customer_id")
SORT_BY_KEY_SQL = _with(CLEAN_CUSTOMERS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS BIGINT) AS position, customer_id
FROM customers_clean""")
CHURN_FLAGS_ALL_CUSTOMERS_SQL = _with(ENRICHED_CTE, """
SELECT c.customer_id, l.last_completed_date,
       NOT COALESCE(l.last_completed_date >= (SELECT cutoff_date FROM cutoff), false) AS churned
FROM customers_clean c
LEFT JOIN (SELECT customer_id, max(order_date) AS last_completed_date FROM completed GROUP BY customer_id) l
  ON c.customer_id IS NOT DISTINCT FROM l.customer_id""")

CHURN_AS_OF_MONTH_ENDS_SQL = _with(ENRICHED_CTE, """
, months AS (
  SELECT order_year_month,
         CAST(last_day(CAST(order_year_month || '-01' AS DATE)) AS DATE) AS as_of
  FROM monthly
),
month_cutoffs AS (
  SELECT m.order_year_month, m.as_of,
         CAST((SELECT max(order_date) FROM orders_clean o WHERE o.order_date <= m.as_of)
              - INTERVAL 90 DAY AS DATE) AS cutoff
  FROM months m
)
SELECT order_year_month, buyers, active, buyers - active AS churned FROM (
  SELECT mc.order_year_month,
    (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM completed c
      WHERE c.customer_id IS NOT NULL AND c.order_date <= mc.as_of) AS buyers,
    (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM completed c
      WHERE c.customer_id IS NOT NULL AND c.order_date <= mc.as_of AND c.order_date >= mc.cutoff) AS active
  FROM month_cutoffs mc)
ORDER BY order_year_month""")

COHORT_RETENTION_SQL = _with(ENRICHED_CTE + """,
bought AS (
  SELECT customer_id, order_year_month, amount FROM completed
  WHERE customer_id IS NOT NULL AND order_year_month IS NOT NULL
),
joined AS (SELECT customer_id, min(order_year_month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month)""", f"""
SELECT cohort_month, order_year_month,
       CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_year_month || '-01' AS DATE)) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / cohort_size AS retention,
       {_msum('amount')} AS total_revenue
FROM bought JOIN joined USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_year_month, cohort_size""")

CUSTOMER_REGION_HISTORY_SQL = _with(ENRICHED_CTE + """,
records AS (
  SELECT customer_id, region, signup_date,
         lead(signup_date) OVER (PARTITION BY customer_id ORDER BY signup_date) AS next_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY signup_date) AS place
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, signup_date
      ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM customers_typed WHERE signup_date IS NOT NULL)
  WHERE rn = 1
),
placed AS (
  SELECT o.order_id, o.amount, o.region AS region_now,
         CASE WHEN o.order_date IS NULL THEN o.region ELSE COALESCE(r.region, o.region) END AS region_then
  FROM completed o LEFT JOIN records r
    ON o.customer_id IS NOT DISTINCT FROM r.customer_id
   AND (o.order_date >= r.signup_date OR r.place = 1)
   AND (r.next_date IS NULL OR o.order_date < r.next_date)
  WHERE o.region IS NOT NULL
)""", f"""
SELECT region_then, region_now, CAST(count(order_id) AS BIGINT) AS num_orders, {_msum('amount')} AS total_revenue
FROM placed GROUP BY region_then, region_now""")

BOUGHT_TOGETHER_SQL = _with(ORDERS_TYPED_CTE + """,
bought AS (
  SELECT DISTINCT customer_id, product FROM orders_typed
  WHERE status = 'completed' AND customer_id IS NOT NULL AND product IN (SELECT product_name FROM products)
),
sizes AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product),
pairs AS (
  SELECT a.product, b.product AS other_product, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product
  GROUP BY a.product, b.product
)""", """
SELECT * FROM (
  SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY shared_buyers DESC, other_product) AS INTEGER) AS position,
         other_product, shared_buyers, shared_buyers / buyers AS buyer_share
  FROM pairs JOIN sizes USING (product))
WHERE position <= 10""")

LINKED_CUSTOMERS_SQL = "WITH RECURSIVE" + CUSTOMERS_TYPED_CTE + """,
usable AS (
  SELECT DISTINCT customer_id, email FROM customers_typed
  WHERE customer_id IS NOT NULL AND contains(email, '@') AND contains(email, '.') AND NOT ends_with(email, '@')
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM usable a JOIN usable b USING (email)),
reached AS (
  SELECT customer_id, customer_id AS other FROM customers_typed WHERE customer_id IS NOT NULL
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS person_id, count(DISTINCT other) AS num_ids FROM reached GROUP BY customer_id"""

PRODUCT_NAME_REPAIRS_SQL = _with(CLEAN_ORDERS_CTE + f""",
texts AS (
  SELECT product, count(*) AS num_rows, {_msum("CASE WHEN status = 'completed' THEN amount END")} AS lost_revenue
  FROM orders_clean WHERE product IS NOT NULL AND product NOT IN (SELECT product_name FROM products WHERE product_name IS NOT NULL)
  GROUP BY product
),
near AS (
  SELECT product, product_name, CAST(levenshtein(lower({_strip('product')}), lower({_strip('product_name')})) AS INTEGER) AS edits
  FROM texts, (SELECT DISTINCT product_name FROM products WHERE product_name IS NOT NULL)
)""", """
SELECT product, num_rows, lost_revenue, product_name AS suggested_name, edits
FROM texts LEFT JOIN near USING (product)
QUALIFY row_number() OVER (PARTITION BY product ORDER BY edits, product_name) = 1""")

# Exact counts, to which the query's estimates are compared.
EXACT_ROLLING_BUYERS_SQL = _with(ENRICHED_CTE + """,
ends AS (SELECT DISTINCT order_year_month, CAST(order_year_month || '-01' AS DATE) AS month FROM completed WHERE order_year_month IS NOT NULL),
bought AS (
  SELECT e.order_year_month, c.customer_id, c.category, c.region
  FROM ends e JOIN completed c
    ON c.order_date < e.month + INTERVAL 1 MONTH AND c.order_date >= e.month - INTERVAL 11 MONTH
  WHERE c.customer_id IS NOT NULL
)""", """
SELECT order_year_month, 'all' AS scope, NULL AS value, count(DISTINCT customer_id) AS buyers
FROM ends LEFT JOIN bought USING (order_year_month) GROUP BY order_year_month
UNION ALL
SELECT order_year_month, 'category', category, count(DISTINCT customer_id)
FROM bought WHERE category IS NOT NULL GROUP BY order_year_month, category
UNION ALL
SELECT order_year_month, 'region', region, count(DISTINCT customer_id)
FROM bought WHERE region IS NOT NULL GROUP BY order_year_month, region""")

_UNMATCHED_BODY = """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM orders_clean o
     LEFT JOIN customers_clean c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
   WHERE c.name IS NULL) AS missing_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM orders_clean o
     LEFT JOIN products p ON o.product IS NOT DISTINCT FROM p.product_name
   WHERE p.product_name IS NULL) AS missing_products"""

UNMATCHED_AUDIT_SQL = _with(CLEAN_CUSTOMERS_CTE + "," + CLEAN_ORDERS_CTE, _UNMATCHED_BODY)

UNMATCHED_ORDER_ROWS_SQL = _with(ENRICHED_CTE, """
SELECT order_id, customer_id, product, status, order_date, amount,
       name IS NULL AS missing_customer, product_name IS NULL AS missing_product
FROM enriched WHERE name IS NULL OR product_name IS NULL""")

REPORT_TOTALS_RECONCILIATION_SQL = _with(ENRICHED_CTE, f"""
SELECT report,
  CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered_rows,
  {_msum('CASE WHEN covered THEN amount END')} AS covered_revenue,
  CAST(count(*) FILTER (WHERE NOT covered) AS BIGINT) AS lost_rows,
  {_msum('CASE WHEN NOT covered THEN amount END')} AS lost_revenue
FROM (
  SELECT 'monthly_revenue' AS report, order_year_month IS NOT NULL AS covered, amount FROM completed
  UNION ALL SELECT 'category_performance', category IS NOT NULL, amount FROM completed
  UNION ALL SELECT 'regional_analysis', region IS NOT NULL, amount FROM completed
  UNION ALL SELECT 'all', true, amount FROM completed
) GROUP BY report""")

REVENUE_RANGE_SQL = _with(ENRICHED_CTE, "SELECT * FROM monthly ORDER BY order_year_month")
CUSTOMER_SEARCH_SQL = _with(ENRICHED_CTE, "SELECT * FROM top ORDER BY total_spend DESC, customer_id")
LEADERBOARD_SORT_SQL = _with(ENRICHED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY lower(region) ASC, total_spend DESC, customer_id ASC) AS INTEGER)
         AS position, customer_id, name, region, total_spend, churned
FROM top ORDER BY position""")
KPI_TOTALS_SQL = _with(ENRICHED_CTE, f"""
SELECT (SELECT {_msum('total_revenue')} FROM monthly) AS total_revenue,
       (SELECT CAST(COALESCE(sum(num_customers), 0) AS BIGINT) FROM regional) AS total_customers,
       (SELECT CAST(COALESCE(sum(num_orders), 0) AS BIGINT) FROM regional) AS total_orders,
       (SELECT CAST(count(*) AS BIGINT) FROM category) AS total_categories""")
MONTH_BOUNDS_SQL = _with(ENRICHED_CTE, """
SELECT COALESCE(min(order_year_month), '') AS min_month, COALESCE(max(order_year_month), '') AS max_month
FROM monthly""")


# --- landed files ------------------------------------------------------------

_ORDER_HEADER = "order_id,customer_id,product,amount,order_date,status"
_CUSTOMER_HEADER = "customer_id,name,email,region,signup_date"

LANDING_CTE = f"""
landed_lines AS (
  SELECT file_id, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM landing_lines
),
landed_per_file AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE line_no > 1 AND text <> '') AS data_lines,
         max(CASE WHEN line_no = 1 THEN text END) AS header,
         string_agg(line, chr(1) ORDER BY line_no) AS body
  FROM landed_lines GROUP BY file_id
),
landed_summary AS (
  SELECT f.file_id, f.file_name, f.received_at, p.header, p.body,
         CASE WHEN p.header = '{_ORDER_HEADER}' THEN 'orders'
              WHEN p.header = '{_CUSTOMER_HEADER}' THEN 'customers' END AS kind,
         CAST(COALESCE(p.n_lines, 0) AS BIGINT) AS n_lines,
         CAST(COALESCE(p.data_lines, 0) AS BIGINT) AS data_lines,
         CASE WHEN COALESCE(p.n_lines, 0) = 0 THEN 'zero_byte'
              WHEN COALESCE(p.data_lines, 0) = 0 THEN 'header_only' ELSE 'ok' END AS verdict
  FROM landing_files f LEFT JOIN landed_per_file p USING (file_id)
),
landed_marked AS (
  SELECT s.*, s.verdict = 'ok' AND EXISTS (
      SELECT 1 FROM landed_summary e
      WHERE e.verdict = 'ok' AND e.body = s.body
        AND (e.received_at < s.received_at OR (e.received_at = s.received_at AND e.file_id < s.file_id))
    ) AS resend
  FROM landed_summary s
),
landed_parsed AS (
  SELECT l.file_id, l.line_no, l.line, m.kind, m.verdict, m.resend,
         list_transform(
           regexp_extract_all(',' || l.text, ',((?:[^",]|"[^"]*")*(?:"[^"]*)?)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM landed_lines l JOIN landed_marked m USING (file_id)
  WHERE l.line_no > 1 AND l.text <> '' AND l.text <> m.header
),
landed_orders AS (
  SELECT file_id, line_no, resend, verdict, len(fields) AS n_fields,
         {_m('fields[1]')} AS order_id, {_m('fields[2]')} AS customer_id, {_m('fields[3]')} AS product,
         {_m('fields[4]')} AS amount, {_m('fields[5]')} AS order_date, {_m('fields[6]')} AS status
  FROM landed_parsed WHERE kind = 'orders'
),
landed_customers AS (
  SELECT file_id, line_no, resend, verdict, len(fields) AS n_fields,
         {_m('fields[1]')} AS customer_id, {_m('fields[2]')} AS name, {_m('fields[3]')} AS email,
         {_m('fields[4]')} AS region, {_m('fields[5]')} AS signup_date
  FROM landed_parsed WHERE kind = 'customers'
),
accepted_orders AS (
  SELECT file_id, line_no, order_id, customer_id, product, amount, order_date, status
  FROM landed_orders WHERE verdict = 'ok' AND NOT resend AND n_fields <= 6
),
accepted_customers AS (
  SELECT file_id, line_no, customer_id, name, email, region, signup_date
  FROM landed_customers WHERE verdict = 'ok' AND NOT resend AND n_fields <= 5
)"""

INPUT_GUARD_SQL = _with(LANDING_CTE, "SELECT file_id, file_name, verdict, data_lines FROM landed_summary")

CSV_SCAN_SQL = _with(LANDING_CTE, """
SELECT file_id, line_no, order_id, customer_id, product, amount, order_date, status
FROM landed_orders WHERE n_fields <= 6""")

LANDED_FILE_INGEST_SQL = _with(LANDING_CTE, "SELECT * FROM accepted_orders")

CUSTOMER_DIMENSION_UPSERT_SQL = _with(
    LANDING_CTE + ",\nall_customers AS (SELECT customer_id, name, email, region, signup_date FROM customers_raw"
    " UNION ALL SELECT customer_id, name, email, region, signup_date FROM accepted_customers),"
    + CLEAN_CUSTOMERS_CTE.replace("FROM customers_raw", "FROM all_customers"),
    "SELECT * FROM customers_clean",
)

INCREMENTAL_ORDER_REFRESH_SQL = _with(
    LANDING_CTE + ",\nall_orders AS (SELECT order_id, customer_id, product, amount, order_date, status"
    " FROM orders_raw UNION ALL SELECT order_id, customer_id, product, amount, order_date, status"
    " FROM accepted_orders)," + CLEAN_ORDERS_CTE.replace("FROM orders_raw", "FROM all_orders"),
    "SELECT * FROM orders_clean",
)

INCREMENTAL_HISTOGRAM_REFRESH_SQL = INCREMENTAL_ORDER_REFRESH_SQL

CURRENT_ORDER_STATE_SQL = _with(LANDING_CTE, f"""
, sent AS (
  SELECT a.order_id, a.customer_id, a.product, {_amount('a.amount')} AS amount, {_date('a.order_date')} AS order_date,
         {_status('a.status')} AS status, a.file_id, a.line_no,
         row_number() OVER (PARTITION BY a.order_id ORDER BY f.received_at DESC, a.file_id DESC, a.line_no DESC) AS back,
         count(*) OVER (PARTITION BY a.order_id) AS times_sent
  FROM accepted_orders a JOIN landing_files f USING (file_id) WHERE a.order_id IS NOT NULL
)
SELECT s.order_id, s.customer_id, s.product, s.amount, s.order_date, s.status, p.status AS previous_status,
       s.times_sent, s.file_id, s.line_no
FROM sent s LEFT JOIN sent p ON p.order_id = s.order_id AND p.back = 2 WHERE s.back = 1""")

REVENUE_RESTATEMENTS_SQL = _with(LANDING_CTE, f"""
, sent AS (
  SELECT a.order_id, CAST(f.received_at AS DATE) AS landing_date, COALESCE({_amount('a.amount')}, 0) AS amount,
         CASE WHEN {_status('a.status')} = 'completed' THEN strftime({_date('a.order_date')}, '%Y-%m') END AS month,
         row_number() OVER (PARTITION BY a.order_id, CAST(f.received_at AS DATE)
                            ORDER BY f.received_at DESC, a.file_id DESC, a.line_no DESC) AS back
  FROM accepted_orders a JOIN landing_files f USING (file_id) WHERE a.order_id IS NOT NULL
),
states AS (
  SELECT landing_date, month, amount, lag(month) OVER w AS old_month, lag(amount) OVER w AS old_amount
  FROM sent WHERE back = 1 WINDOW w AS (PARTITION BY order_id ORDER BY landing_date)
),
moves AS (
  SELECT landing_date, month, amount, CAST(month IS DISTINCT FROM old_month AS INTEGER) AS added, 0 AS removed
  FROM states WHERE month IS NOT NULL AND (month IS DISTINCT FROM old_month OR amount <> old_amount)
  UNION ALL
  SELECT landing_date, old_month, -old_amount, 0, CAST(month IS DISTINCT FROM old_month AS INTEGER)
  FROM states WHERE old_month IS NOT NULL AND (month IS DISTINCT FROM old_month OR amount <> old_amount)
)
SELECT d.landing_date, d.month AS order_year_month,
       CAST(sum(m.added) FILTER (WHERE m.landing_date = d.landing_date) AS BIGINT) AS orders_added,
       CAST(sum(m.removed) FILTER (WHERE m.landing_date = d.landing_date) AS BIGINT) AS orders_removed,
       {_msum('CASE WHEN m.landing_date = d.landing_date THEN m.amount END')} AS revenue_change,
       {_msum('m.amount')} AS total_revenue
FROM (SELECT DISTINCT landing_date, month FROM moves) d JOIN moves m ON m.month = d.month AND m.landing_date <= d.landing_date
GROUP BY d.landing_date, d.month""")

_REPORT_ROWS = """
SELECT 'monthly_revenue' AS report, order_year_month AS report_key, total_revenue AS revenue FROM monthly
UNION ALL SELECT 'top_customers', customer_id, total_spend FROM top
UNION ALL SELECT 'category_performance', category, total_revenue FROM category
UNION ALL SELECT 'regional_analysis', region, total_revenue FROM regional"""

LANDED_REPORT_REFRESH_SQL = f"""
WITH before AS ({_with(ENRICHED_CTE, _REPORT_ROWS)}),
after AS ({_with(
    LANDING_CTE + ",\nall_orders AS (SELECT order_id, customer_id, product, amount, order_date, status FROM orders_raw"
    " UNION ALL SELECT order_id, customer_id, product, amount, order_date, status FROM accepted_orders),"
    "\nall_customers AS (SELECT customer_id, name, email, region, signup_date FROM customers_raw"
    " UNION ALL SELECT customer_id, name, email, region, signup_date FROM accepted_customers),"
    + ENRICHED_CTE.replace("FROM orders_raw", "FROM all_orders").replace("FROM customers_raw", "FROM all_customers"),
    _REPORT_ROWS)})
SELECT report, report_key, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM before b FULL JOIN after a USING (report, report_key)"""

FILE_QUALITY_SQL = _with(LANDING_CTE, f"""
SELECT s.file_id, s.verdict, s.resend,
  CAST((SELECT count(*) FROM landed_lines l WHERE l.file_id = s.file_id AND l.line_no > 1 AND l.text = '') AS BIGINT)
    AS blank_lines,
  CAST((SELECT count(*) FROM landed_lines l WHERE l.file_id = s.file_id AND l.line_no > 1 AND l.text <> ''
        AND l.text = s.header) AS BIGINT) AS header_repeats,
  CAST((SELECT count(*) FROM landed_parsed p WHERE p.file_id = s.file_id
        AND len(p.fields) > CASE p.kind WHEN 'orders' THEN 6 WHEN 'customers' THEN 5 END) AS BIGINT) AS quarantined,
  CAST(CASE WHEN s.verdict = 'ok' AND NOT s.resend AND s.kind IS NOT NULL THEN
    (SELECT count(*) FROM landed_parsed p WHERE p.file_id = s.file_id
       AND len(p.fields) <= CASE p.kind WHEN 'orders' THEN 6 ELSE 5 END) ELSE 0 END AS BIGINT) AS accepted,
  CAST((SELECT count(*) FROM accepted_orders a WHERE a.file_id = s.file_id
        AND a.order_id IS NULL AND a.customer_id IS NULL) AS BIGINT) AS unidentified,
  CAST((SELECT count(*) FROM accepted_orders a WHERE a.file_id = s.file_id
        AND NOT (a.order_id IS NULL AND a.customer_id IS NULL)
        AND a.order_date IS NOT NULL AND {_date('a.order_date')} IS NULL) AS BIGINT) AS bad_dates,
  CAST((SELECT count(*) FROM accepted_orders a WHERE a.file_id = s.file_id
        AND NOT (a.order_id IS NULL AND a.customer_id IS NULL)
        AND a.amount IS NOT NULL AND {_amount('a.amount')} IS NULL) AS BIGINT) AS bad_amounts,
  CAST((SELECT count(*) FROM accepted_orders a WHERE a.file_id = s.file_id
        AND NOT (a.order_id IS NULL AND a.customer_id IS NULL)
        AND a.status IS NOT NULL AND {_status('a.status')} IS NULL) AS BIGINT) AS unknown_status
FROM landed_marked s""")


# --- cleaning audits and job outputs -----------------------------------------

_CUSTOMER_RAW_COLS = ["customer_id", "name", "email", "region", "signup_date"]


def _report_rows(table: str, raw: str, clean: str, cols: list[str], dupes: bool) -> str:
    dup = "(SELECT count(*) FROM {raw}) - (SELECT count(*) FROM {clean})" if dupes else "0"
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST((SELECT count(*) FROM {raw}) AS BIGINT) AS rows_before, "
            f"CAST((SELECT count(*) FROM {clean}) AS BIGINT) AS rows_after, "
            f"CAST({dup.format(raw=raw, clean=clean)} AS BIGINT) AS duplicates_removed, "
            f"CAST((SELECT count(*) FROM {raw} WHERE {_missing(c)}) AS BIGINT) AS nulls_before, "
            f"CAST((SELECT count(*) FROM {clean} WHERE {c} IS NULL) AS BIGINT) AS nulls_after"
        )
    return "\nUNION ALL ".join(parts)


_CLEANING_REPORT_BODY = (
    _report_rows("customers", "customers_raw", "customers_clean", _CUSTOMER_RAW_COLS, True)
    + "\nUNION ALL "
    + _report_rows("orders", "orders_raw", "orders_clean", _RAW_ORDER_COLS, False)
)

CLEANING_REPORT_SQL = _with(CLEAN_CUSTOMERS_CTE + "," + CLEAN_ORDERS_CTE, _CLEANING_REPORT_BODY)

_REGION_FILLED = f"({_missing('region', _TEXT_TOKENS)} OR {_missing(_strip('region'), _TEXT_TOKENS)})"

COUNTER_CTES = CLEAN_CUSTOMERS_CTE + "," + CLEAN_ORDERS_CTE + f""",
customers_flagged AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST,
               region ASC NULLS LAST, region_filled ASC) AS rn
    FROM (SELECT {_m('customer_id')} AS customer_id, {_name('name')} AS name, {_email('email')} AS email,
                 {_region('region')} AS region, {_date(_m('signup_date'))} AS signup_date,
                 {_REGION_FILLED} AS region_filled
          FROM customers_raw) t)
  WHERE rn = 1
),
counters AS (
  SELECT 'customers_duplicates_removed' AS metric,
         CAST((SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM customers_clean) AS BIGINT) AS value
  UNION ALL SELECT 'customers_invalid_emails',
         CAST((SELECT count(*) FROM customers_clean WHERE NOT is_valid_email) AS BIGINT)
  UNION ALL SELECT 'customers_regions_filled',
         CAST((SELECT count(*) FROM customers_flagged WHERE region_filled) AS BIGINT)
  UNION ALL SELECT 'customers_unparseable_dates',
         CAST((SELECT count(*) FROM customers_raw
               WHERE NOT {_missing('signup_date')} AND {_date('signup_date')} IS NULL) AS BIGINT)
  UNION ALL SELECT 'orders_dropped',
         CAST((SELECT count(*) FROM orders_raw WHERE {_missing('order_id')} AND {_missing('customer_id')}) AS BIGINT)
  UNION ALL SELECT 'orders_amounts_missing',
         CAST((SELECT count(*) FROM orders_raw WHERE NOT ({_missing('order_id')} AND {_missing('customer_id')})
               AND {_missing('amount')}) AS BIGINT)
  UNION ALL SELECT 'orders_unparseable_dates',
         CAST((SELECT count(*) FROM orders_raw WHERE NOT ({_missing('order_id')} AND {_missing('customer_id')})
               AND NOT {_missing('order_date')} AND {_date('order_date')} IS NULL) AS BIGINT)
  UNION ALL SELECT 'orders_duplicates_removed', CAST(0 AS BIGINT)
)"""

CLEANING_COUNTERS_SQL = _with(COUNTER_CTES, "SELECT * FROM counters")

CLEANING_JOB_SQL = CLEAN_ORDERS_SQL
REPORT_LOOKUP_SQL = REGIONAL_ANALYSIS_SQL
CSV_SINK_SQL = TOP_CUSTOMERS_SQL
NIGHTLY_REFRESH_SQL = KPI_TOTALS_SQL

ANALYSIS_JOB_SQL = _with(ENRICHED_CTE, f"""
SELECT 'monthly_revenue' AS report, CAST(count(*) AS BIGINT) AS row_count,
       {_msum('total_revenue')} AS total_revenue FROM monthly
UNION ALL SELECT 'top_customers', CAST(count(*) AS BIGINT), {_msum('total_spend')} FROM top
UNION ALL SELECT 'category_performance', CAST(count(*) AS BIGINT), {_msum('total_revenue')} FROM category
UNION ALL SELECT 'regional_analysis', CAST(count(*) AS BIGINT), {_msum('total_revenue')} FROM regional""")

QUALITY_AUDIT_JOB_SQL = _with(COUNTER_CTES + f""",
report AS ({_CLEANING_REPORT_BODY}),
unmatched AS ({_UNMATCHED_BODY})""", """
SELECT 'counter' AS scope, CAST(NULL AS VARCHAR) AS column_name, metric, value FROM counters
UNION ALL SELECT table_name, column_name, 'nulls_before', nulls_before FROM report
UNION ALL SELECT table_name, column_name, 'nulls_after', nulls_after FROM report WHERE nulls_after IS NOT NULL
UNION ALL SELECT DISTINCT table_name, CAST(NULL AS VARCHAR), 'rows_before', rows_before FROM report
UNION ALL SELECT DISTINCT table_name, CAST(NULL AS VARCHAR), 'rows_after', rows_after FROM report
UNION ALL SELECT DISTINCT table_name, CAST(NULL AS VARCHAR), 'duplicates_removed', duplicates_removed FROM report
UNION ALL SELECT 'join', CAST(NULL AS VARCHAR), 'missing_customers', missing_customers FROM unmatched
UNION ALL SELECT 'join', CAST(NULL AS VARCHAR), 'missing_products', missing_products FROM unmatched""")
