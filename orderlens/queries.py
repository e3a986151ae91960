"""Named queries over a folder of source tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``customers_raw``, ``orders_raw``, ``products``, ``landing_files``,
``landing_lines``) and returns a DataFrame.  They compose the operators of
:mod:`orderlens.operators` the way the cleaning and reporting jobs do.  Most
report queries write the cleaned tables to the session's shared folder when
called; the rest is computed when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import functions as fx
from orderlens.operators import buyers, churn, cleaning, dashboard, enrich, linking, quality, reports
from orderlens.operators import approx, churn_risk as risk, ordering
from orderlens.plans import ingest, jobs, refresh, restatements, store
from orderlens.sources import csv_files, landing, tables


# --- column cleaning -------------------------------------------------------


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names and regions stripped of outer Unicode white space."""
    raw = tables.raw_customers(spark, data_dir).select("customer_id", "name", "region")
    return cleaning.trim_text(raw, ("name", "region"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order extract with empty text and missing tokens as null."""
    return cleaning.blank_to_null(tables.raw_orders(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order date text and its parsed date."""
    raw = tables.raw_orders(spark, data_dir)
    return raw.select(
        F.col("order_date").alias("order_date_text"),
        fx.parse_date(fx.null_if_missing("order_date")).alias("order_date"),
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails lower-cased and stripped; blanks and tokens null."""
    raw = tables.raw_customers(spark, data_dir)
    return raw.select(
        fx.null_if_missing("customer_id").alias("customer_id"),
        fx.normalize_email("email").alias("email"),
    )


def flag_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer email with its validity flag; no row is dropped."""
    emails = normalize_email(spark, data_dir)
    return emails.withColumn("is_valid_email", fx.email_is_valid("email"))


def fill_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer regions stripped, missing ones filled with Unknown."""
    raw = tables.raw_customers(spark, data_dir)
    return raw.select(
        fx.null_if_missing("customer_id").alias("customer_id"),
        fx.region_or_unknown("region").alias("region"),
    )


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amount text and its numeric value; junk becomes null."""
    raw = tables.raw_orders(spark, data_dir)
    return raw.select(
        F.col("amount").alias("amount_text"),
        fx.parse_amount(fx.null_if_missing("amount")).alias("amount"),
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status text and its canonical status."""
    raw = tables.raw_orders(spark, data_dir)
    return raw.select(
        F.col("status").alias("status_text"),
        fx.normalize_status(fx.null_if_missing("status")).alias("status"),
    )


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed order date and its yyyy-MM month key."""
    dates = parse_dates(spark, data_dir).select("order_date")
    return dates.withColumn("order_year_month", fx.year_month("order_date"))


def drop_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders, missing values null, without rows missing both ids."""
    raw = tables.raw_orders(spark, data_dir)
    return cleaning.blank_to_null(cleaning.drop_unidentified(raw))


# --- cleaning --------------------------------------------------------------


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned customer record per id: the latest signup wins."""
    return cleaning.clean_customers(tables.raw_customers(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table."""
    return cleaning.clean_customers(tables.raw_customers(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table."""
    return cleaning.clean_orders(tables.raw_orders(spark, data_dir))


def impute_group_median(spark: SparkSession, data_dir: str, keep_ungrouped: bool = False) -> DataFrame:
    """Kept orders with null amounts filled from their product's exact median."""
    typed = cleaning.typed_orders(tables.raw_orders(spark, data_dir))
    filled = cleaning.impute_amounts(typed, keep_ungrouped=keep_ungrouped, use_global=False)
    return filled.select("order_id", "customer_id", "product", "amount")


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept orders after the product fill and the global-median fill."""
    typed = cleaning.typed_orders(tables.raw_orders(spark, data_dir))
    filled = cleaning.impute_amounts(typed, keep_ungrouped=False, use_global=True)
    return filled.select("order_id", "customer_id", "product", "amount")


def approx_group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_global_median, with bounded-memory approximate medians."""
    typed = cleaning.typed_orders(tables.raw_orders(spark, data_dir))
    filled = approx.impute_amounts_approx(typed)
    return filled.select("order_id", "customer_id", "product", "amount")


# --- enrichment and reports ------------------------------------------------


def _clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned orders and customers, written once to a fresh workspace, and the catalogue.

    Report queries use the cleaned orders several times (spend, active
    customers, cutoff); reading them back from a written table runs the
    cleaning plan once and keeps the report plans short.
    """
    root = store.new_workspace(spark, "clean")
    run = store.new_run_id()
    jobs.clean_tables_into(
        spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir), root, run
    )
    return (
        store.read_table(spark, root, run, jobs.ORDERS),
        store.read_table(spark, root, run, jobs.CUSTOMERS),
        tables.products(spark, data_dir),
    )


def _completed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders, customers, catalogue = _clean(spark, data_dir)
    return orders, enrich.completed_orders(enrich.enrich_orders(orders, customers, catalogue))


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with the matching cleaned customer's columns."""
    orders, customers, _ = _clean(spark, data_dir)
    return enrich.join_customers(orders, customers)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with customer name and region and the catalogue columns."""
    return enrich.enrich_orders(*_clean(spark, data_dir))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with status 'completed'."""
    return _completed(spark, data_dir)[1]


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month."""
    return reports.monthly_revenue(completed_orders(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed spend per customer id, name and region."""
    return reports.customer_spend(completed_orders(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, average order value and order count per category."""
    return reports.category_performance(completed_orders(spark, data_dir))


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders, revenue and revenue per customer per region."""
    return reports.regional_analysis(completed_orders(spark, data_dir))


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, orders and customers by month, category and region, with all subtotals."""
    return reports.revenue_drilldown(completed_orders(spark, data_dir))


def approx_regional_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional report with sketch-based distinct-customer counts."""
    return reports.approx_regional_analysis(completed_orders(spark, data_dir))


def churn_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order date of any status and the churn cutoff."""
    return reports.churn_cutoff(clean_orders(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a completed order on or after the cutoff."""
    orders, completed = _completed(spark, data_dir)
    return reports.active_customers(completed, reports.churn_cutoff(orders))


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spending customer with a churn flag."""
    orders, completed = _completed(spark, data_dir)
    active = reports.active_customers(completed, reports.churn_cutoff(orders))
    return reports.churn_flag(reports.customer_spend(completed), active)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten biggest spenders with churn flags."""
    orders, completed = _completed(spark, data_dir)
    active = reports.active_customers(completed, reports.churn_cutoff(orders))
    return reports.top_customers(reports.customer_spend(completed), active, k)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer ids numbered in ascending id order, the null id last."""
    customers = clean_customers(spark, data_dir).select("customer_id")
    return ordering.number_rows(customers, [F.asc_nulls_last("customer_id")])


def churn_flags_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned customer with last completed order date and churn flag."""
    orders, customers, catalogue = _clean(spark, data_dir)
    completed = enrich.completed_orders(enrich.enrich_orders(orders, customers, catalogue))
    return churn.churn_flags_all_customers(customers, completed, reports.churn_cutoff(orders))


def churn_as_of_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, active and churned customers at each report month's end."""
    orders, completed = _completed(spark, data_dir)
    months = reports.monthly_revenue(completed)
    return churn.churn_as_of_month_ends(orders, completed, months)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new buyers came back in later months, and what they spent."""
    return buyers.cohort_retention(completed_orders(spark, data_dir))


def customer_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue by the region customers had when ordering and the one they have now."""
    typed = cleaning.customers_before_dedup(tables.raw_customers(spark, data_dir))
    history = store.staged(buyers.region_history(typed), "region-history")
    return buyers.revenue_by_past_region(completed_orders(spark, data_dir), history)


def rolling_year_buyers(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Distinct buyers in the twelve months up to each month: all, by category and by region."""
    summaries = store.staged(buyers.buyer_summaries(completed_orders(spark, data_dir)), "buyer-summaries")
    return buyers.rolling_buyers(summaries, months)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's chance of no completed order in the 90 days from the churn cutoff, and what happened."""
    return risk.churn_risk(cleaning.typed_orders(tables.raw_orders(spark, data_dir)))


def bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product the ten others that most of its buyers bought too."""
    completed = cleaning.typed_orders(tables.raw_orders(spark, data_dir)).where("status = 'completed'")
    return buyers.bought_together(completed, tables.products(spark, data_dir), k)


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that belong to one person, by the email addresses they share."""
    return linking.linked_customers(cleaning.customers_before_dedup(tables.raw_customers(spark, data_dir)))


# --- quality ---------------------------------------------------------------


def product_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue product that each unmatched product text most likely means, and the revenue it hides."""
    return linking.product_name_repairs(clean_orders(spark, data_dir), tables.products(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and per-column nulls before and after cleaning."""
    raw_c = tables.raw_customers(spark, data_dir)
    raw_o = tables.raw_orders(spark, data_dir)
    return quality.cleaning_report(
        raw_c, cleaning.clean_customers(raw_c), raw_o, cleaning.clean_orders(raw_o)
    )


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning did, one metric per row."""
    return quality.cleaning_counters(
        tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir)
    )


def unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of orders with no customer name and with no catalogue product."""
    return quality.unmatched_audit(*_clean(spark, data_dir))


def unmatched_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows that found no customer name or no product."""
    return quality.unmatched_order_rows(join_products(spark, data_dir))


def report_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rows and revenue each report covers and loses."""
    return quality.report_totals_reconciliation(completed_orders(spark, data_dir))


# --- dashboard -------------------------------------------------------------


def revenue_range(spark: SparkSession, data_dir: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Monthly revenue between optional month bounds."""
    return dashboard.revenue_range(monthly_revenue(spark, data_dir), start, end)


def customer_search(spark: SparkSession, data_dir: str, term: str | None = None) -> DataFrame:
    """Leaderboard rows whose name contains a term."""
    return dashboard.customer_search(top_customers(spark, data_dir), term)


def leaderboard_sort(spark: SparkSession, data_dir: str, sort_key: str = "region",
                     direction: str | None = "asc") -> DataFrame:
    """The leaderboard re-sorted by one column."""
    return dashboard.leaderboard_sort(top_customers(spark, data_dir), sort_key, direction)


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline totals from the three reports."""
    completed = completed_orders(spark, data_dir)
    return dashboard.kpi_totals(
        reports.monthly_revenue(completed),
        reports.regional_analysis(completed),
        reports.category_performance(completed),
    )


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month of the revenue report."""
    return dashboard.month_bounds(monthly_revenue(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard as JSON records."""
    return dashboard.json_records(top_customers(spark, data_dir))


# --- landed files ----------------------------------------------------------


def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)


def input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per landed file."""
    return landing.input_guard(*_landing(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every landed order file, parsed by its header."""
    return landing.csv_scan(*_landing(spark, data_dir), kind="orders")


def _ingested(spark: SparkSession, data_dir: str) -> str:
    """Ingest every landed file into a fresh store, twice: the second run must add nothing."""
    files, lines = _landing(spark, data_dir)
    root = store.new_workspace(spark, "ingest")
    ingest.ingest_landed_files(spark, files, lines, root)
    if ingest.ingest_landed_files(spark, files, lines, root) is not None:
        raise RuntimeError("a second ingest over the same files found new files")
    return root


def landed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order rows of all landed files (re-deliveries once, bad lines quarantined)."""
    return ingest.read_store(spark, _ingested(spark, data_dir), ingest.ORDERS)


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer table, started from the extract and merged with every accepted landed customer row."""
    customers = refresh.CustomerTable(spark, store.new_workspace(spark, "customer-table"))
    customers.start(tables.raw_customers(spark, data_dir))
    customers.refresh(_ingested(spark, data_dir))
    return customers.read()


def incremental_order_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order table, started from the extract and refreshed with every accepted landed order row."""
    return _refreshed_orders(spark, data_dir, _ingested(spark, data_dir)).read()


def _refreshed_orders(spark: SparkSession, data_dir: str, ingested: str) -> refresh.OrderTable:
    orders = refresh.OrderTable(spark, store.new_workspace(spark, "order-table"))
    orders.start(tables.raw_orders(spark, data_dir))
    orders.refresh(ingested)
    return orders


def incremental_histogram_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after landed files moved the medians that its stored amount counts give.

    The landed files arrive in two batches; neither reads the extract again.
    """
    files, lines = _landing(spark, data_dir)
    orders = refresh.OrderTable(spark, store.new_workspace(spark, "order-table"))
    orders.start(tables.raw_orders(spark, data_dir))
    root = store.new_workspace(spark, "ingest")
    middle = files.select(F.percentile_approx("file_id", 0.5)).scalar()
    for batch in (files.where(F.col("file_id") <= middle), files):
        ingest.ingest_landed_files(spark, batch, lines, root)
        orders.refresh(root)
    return orders.read()


def current_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed order as it was last sent, with its status before and how often it was sent."""
    states = refresh.OrderStates(spark, store.new_workspace(spark, "order-states"))
    states.refresh(_ingested(spark, data_dir))
    return states.read()


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's landed files changed the revenue of each month."""
    history = restatements.Restatements(spark, store.new_workspace(spark, "restatements"))
    history.refresh(_ingested(spark, data_dir))
    return history.read()


def landed_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in every report row before and after all landed files were taken in."""
    root, products = store.new_workspace(spark, "refresh"), tables.products(spark, data_dir)
    customers, orders = refresh.CustomerTable(spark, f"{root}/customers"), refresh.OrderTable(spark, f"{root}/orders")
    customers.start(tables.raw_customers(spark, data_dir))
    orders.start(tables.raw_orders(spark, data_dir))
    before = refresh.publish_reports(spark, customers, orders, products, f"{root}/reports")
    landed = _ingested(spark, data_dir)
    customers.refresh(landed)
    orders.refresh(landed)
    after = refresh.publish_reports(spark, customers, orders, products, f"{root}/reports")
    return refresh.report_changes(spark, f"{root}/reports", before, after)


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: verdict, re-delivery and line and row quality counts."""
    return landing.file_quality(*_landing(spark, data_dir))


# --- jobs ------------------------------------------------------------------


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh workspace; the committed cleaned orders."""
    root = store.new_workspace(spark, "cleaning")
    run = jobs.cleaning_job(
        spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir), root
    )
    return store.read_table(spark, root, run, jobs.ORDERS)


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then report into a fresh workspace; one summary row per written report."""
    cleaned = store.new_workspace(spark, "cleaning")
    jobs.cleaning_job(spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir), cleaned)
    root = store.new_workspace(spark, "analysis")
    run = jobs.analysis_job(spark, cleaned, tables.products(spark, data_dir), root)
    return jobs.report_summary(spark, root, run)


def _nightly(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = store.new_workspace(spark, "nightly")
    run = jobs.nightly_refresh(
        spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir),
        tables.products(spark, data_dir), root,
    )
    return root, run


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh; the headline totals over the freshly written reports."""
    root, run = _nightly(spark, data_dir)
    return store.read_table(spark, root, run, "kpi_totals")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh; the published (report, record) rows."""
    root, run = _nightly(spark, data_dir)
    return store.read_table(spark, root, run, "dashboard_records")


def quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and audit; the written data-quality table."""
    root = store.new_workspace(spark, "quality")
    run = jobs.quality_audit_job(
        spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir),
        tables.products(spark, data_dir), root,
    )
    return store.read_table(spark, root, run, "quality_audit")


def report_lookup(spark: SparkSession, data_dir: str, name: str = "regional_analysis") -> DataFrame:
    """Clean and report, then serve one stored report by name."""
    cleaned = store.new_workspace(spark, "cleaning")
    jobs.cleaning_job(spark, tables.raw_customers(spark, data_dir), tables.raw_orders(spark, data_dir), cleaned)
    root = store.new_workspace(spark, "analysis")
    jobs.analysis_job(spark, cleaned, tables.products(spark, data_dir), root)
    return jobs.report_lookup(spark, root, name)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard as CSV (twice, replacing) and read it back with its types."""
    top = top_customers(spark, data_dir)
    path = store.new_workspace(spark, "csv") + "/top_customers"
    csv_files.write_report_csv(top, path)
    csv_files.write_report_csv(top, path)
    return csv_files.read_report_csv(spark, path, top.schema)
