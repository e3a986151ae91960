"""Exactly-once ingest of landed files into append-only stores.

Each run takes the landed files not yet ingested (an anti-join against the
registry of earlier committed runs), checks them (zero-byte, header-only,
re-delivered), parses their lines, and writes accepted order rows, accepted
customer rows, quarantined lines and the registry entries into one run that
it then commits.  A stopped run is never visible and its files are simply
picked up again; running again over the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import CUSTOMER_COLUMNS, ORDER_COLUMNS
from orderlens.plans import store
from orderlens.sources import landing

REGISTRY = "registry"
ORDERS = "orders"
CUSTOMERS = "customers"
QUARANTINE = "quarantine"

_EMPTY = {
    ORDERS: ", ".join(["file_id bigint", "line_no int"] + [f"{c} string" for c in ORDER_COLUMNS]),
    CUSTOMERS: ", ".join(["file_id bigint", "line_no int"] + [f"{c} string" for c in CUSTOMER_COLUMNS]),
    QUARANTINE: "file_id bigint, line_no int, line string, n_fields int, reason string",
    REGISTRY: "file_id bigint, verdict string, resend boolean, received_at timestamp_ntz, "
              "_fp_xx decimal(38,0), _fp_mm bigint, _fp_len bigint, n_lines bigint",
}


def read_store(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Union of ``table`` over every committed ingest run (empty when there is none)."""
    return read_runs(spark, root, table, store.committed_runs(spark, root))


def read_runs(spark: SparkSession, root: str, table: str, runs: list[str]) -> DataFrame:
    """Union of ``table`` over the given ingest runs (empty when there is none)."""
    paths = [store.run_path(root, r, table) for r in runs]
    paths = [p for p in paths if store.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], _EMPTY[table])
    return spark.read.parquet(*paths)


def ingest_landed_files(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str) -> str | None:
    """Ingest the landed files that no committed run has taken; returns the new run id or None.

    Re-deliveries are judged against every file seen so far: a new file is a
    re-delivery when a committed run's accepted file, or an earlier one of
    this run, has the same content.  ``lines`` needs only the new files' lines.
    """
    seen = read_store(spark, root, REGISTRY).select("file_id")
    new_files = files.join(seen, "file_id", "left_anti")
    if new_files.isEmpty():
        return None
    new_lines = lines.join(new_files.select("file_id"), "file_id", "left_semi")
    summary = landing.file_summary(new_files, new_lines)
    # An ingested file outranks any new one, whenever either arrived; its
    # fingerprint in the registry stands for its lines, which may be gone.
    fingerprint = ["_fp_xx", "_fp_mm", "_fp_len", "n_lines"]
    ingested = read_store(spark, root, REGISTRY).where((F.col("verdict") == "ok") & ~F.col("resend"))
    ingested = ingested.select(*fingerprint).distinct().withColumn("_ingested", F.lit(True))
    marked = landing.mark_redeliveries(summary, new_lines).join(ingested, fingerprint, "left")
    again = F.col("resend") | ((F.col("verdict") == "ok") & F.coalesce("_ingested", F.lit(False)))
    # The checks read and compare lines; their result, one row a file, is written once for all four tables.
    scratch = store.Scratch("landed-files")
    marked = scratch.staged(marked.withColumn("resend", again).select(*summary.columns, "resend"))

    run = store.new_run_id()
    orders, order_q = landing.ingest_lines(marked, new_lines, "orders")
    customers, customer_q = landing.ingest_lines(marked, new_lines, "customers")
    store.write_table(orders, root, run, ORDERS)
    store.write_table(customers, root, run, CUSTOMERS)
    store.write_table(order_q.unionByName(customer_q), root, run, QUARANTINE)
    store.write_table(
        marked.select("file_id", "verdict", "resend", "received_at", "_fp_xx", "_fp_mm", "_fp_len", "n_lines"),
        root, run, REGISTRY,
    )
    store.commit(spark, root, run)
    scratch.drop_all()
    return run
