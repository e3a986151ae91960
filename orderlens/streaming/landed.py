"""Streaming ingest of landed files.

The source is an inbox folder of Parquet files with one row per line of a
landed file (:data:`INBOX_SCHEMA`; a zero-byte file is one row with null
line_no and line).  Spark's file source never splits an inbox file across
micro-batches, so each batch holds whole landed files where an inbox file does,
or where a batch takes all files of a delivery.  The per-file checks of
:mod:`orderlens.sources.landing` then apply to a batch as they do to a table.

Every job is ``readStream`` -> ``foreachBatch``.  The handler turns the
batch into accepted rows and merges them into the job's outputs as a new
committed version named after the batch id (see
:mod:`orderlens.plans.store`).  State from earlier batches is read only from
versions before the current batch id, so a batch that is retried after a
stop recomputes the same version instead of adding its rows twice; together
with the stream checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import (
    is_missing,
    normalize_status,
    parse_amount,
    parse_date,
    year_month,
)
from orderlens.plans import store
from orderlens.sources import landing

INBOX_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("byte_size", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

FINGERPRINT = ["_fp_xx", "_fp_mm", "_fp_len", "n_lines"]
REGISTRY = "registry"

LANDED_ORDER_COLUMNS = [
    "file_id", "line_no", "order_id", "customer_id", "product", "amount", "order_date", "status",
    "order_year_month",
]


def read_inbox(spark: SparkSession, inbox: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The inbox as a stream; each micro-batch takes up to ``files_per_trigger`` inbox files, or with None all new ones."""
    stream = spark.readStream.schema(INBOX_SCHEMA)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(inbox)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's files (one row each) and lines."""
    files = batch.select("file_id", "file_name", "byte_size", "received_at").dropDuplicates(["file_id"])
    lines = batch.where(F.col("line_no").isNotNull()).select("file_id", "line_no", "line")
    return files, lines


def mark_against_registry(summary: DataFrame, registry: DataFrame | None) -> DataFrame:
    """``summary`` with ``resend``: an accepted file with the same content came earlier.

    Earlier means an accepted file of a previous batch (the registry) or, in
    this batch, one with an earlier (received_at, file_id).  Content equality
    is the fingerprint of :func:`orderlens.sources.landing.file_summary`.
    """
    ok = summary.where(F.col("verdict") == "ok").select("file_id", "received_at", *FINGERPRINT,
                                                        F.lit(0).alias("_new"))
    known = ok.limit(0) if registry is None else registry.select(
        "file_id", "received_at", *FINGERPRINT, F.lit(-1).alias("_new")
    )
    order = Window.partitionBy(*FINGERPRINT).orderBy("_new", "received_at", "file_id")
    ranked = known.unionByName(ok).withColumn("_rank", F.row_number().over(order))
    resend = ranked.where((F.col("_new") == 0) & (F.col("_rank") > 1)).select(
        "file_id", F.lit(True).alias("_resend")
    )
    return summary.join(resend, "file_id", "left").withColumn(
        "resend", F.coalesce(F.col("_resend"), F.lit(False))
    ).drop("_resend")


def clean_landed_orders(accepted: DataFrame) -> DataFrame:
    """Accepted landed order rows, typed and without rows missing both ids; amounts not imputed."""
    kept = accepted.where(~(is_missing(F.col("order_id")) & is_missing(F.col("customer_id"))))
    return kept.select(
        "file_id",
        "line_no",
        "order_id",
        "customer_id",
        "product",
        parse_amount("amount").alias("amount"),
        parse_date("order_date").alias("order_date"),
        normalize_status("status").alias("status"),
    ).withColumn("order_year_month", year_month("order_date"))


class LandedBatch:
    """What one micro-batch of landed files yields, checked against earlier batches.

    The checks read every line, so their result, one row a file, is written to
    ``scratch`` once for all outputs of the batch.
    """

    def __init__(self, batch: DataFrame, registry: DataFrame | None, scratch: store.Scratch):
        files, lines = split_batch(batch)
        self.summary = scratch.staged(mark_against_registry(landing.file_summary(files, lines), registry))
        self.lines = lines
        self.orders, self.order_quarantine = landing.ingest_lines(self.summary, lines, "orders")
        self.customers, self.customer_quarantine = landing.ingest_lines(self.summary, lines, "customers")

    def accepted_files(self) -> DataFrame:
        """Fingerprints of this batch's ingested files, for later batches' re-delivery checks."""
        return self.summary.where((F.col("verdict") == "ok") & ~F.col("resend")).select(
            "file_id", "received_at", *FINGERPRINT
        )

    def clean_orders(self) -> DataFrame:
        return clean_landed_orders(self.orders)

    def quarantine(self) -> DataFrame:
        """Lines with too many fields, with the ``kind`` of their file."""
        orders = self.order_quarantine.withColumn("kind", F.lit("orders"))
        return orders.unionByName(self.customer_quarantine.withColumn("kind", F.lit("customers")))


def _read_runs(spark: SparkSession, root: str, table: str, before: str | None) -> DataFrame | None:
    """Union of ``table`` over committed runs that sort before ``before``."""
    runs = [r for r in store.committed_runs(spark, root) if before is None or r < before]
    paths = [store.run_path(root, r, table) for r in runs]
    paths = [p for p in paths if store.exists(spark, p)]
    return spark.read.parquet(*paths) if paths else None


def previous_version(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame | None:
    """``table`` as committed by the latest batch before ``batch_id``, or None."""
    run = store.latest_run(spark, root, before=store.sequence_id(batch_id))
    if run is None or not store.exists(spark, store.run_path(root, run, table)):
        return None
    return store.read_table(spark, root, run, table)


def run_stream(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    files_per_trigger: int | None = 1,
) -> None:
    """Process everything in the inbox now (an available-now trigger) and stop.

    ``checkpoint`` is the stream's checkpoint folder: a later call resumes
    after the last completed batch.  With ``files_per_trigger`` None everything
    new is one batch.
    """
    query = (
        read_inbox(spark, inbox, files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LandedOrdersJob:
    """Clean order lines of landed files into an append-only, committed order table.

    Outputs per batch: ``orders`` (cleaned rows), ``quarantine`` (lines with
    too many fields, with file and line number), ``file_quality`` and the
    ``registry`` of ingested file fingerprints.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def registry(self, batch_id: int) -> DataFrame | None:
        return _read_runs(self.spark, self.root, REGISTRY, store.sequence_id(batch_id))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        run = store.sequence_id(batch_id)
        if store.is_committed(self.spark, self.root, run):
            return  # a replayed batch; readers may be using its files
        scratch = store.Scratch("landed-batch")
        landed = LandedBatch(batch, self.registry(batch_id), scratch)
        store.write_table(landed.accepted_files(), self.root, run, REGISTRY)
        store.write_table(landed.clean_orders(), self.root, run, "orders")
        store.write_table(landed.quarantine(), self.root, run, "quarantine")
        store.commit(self.spark, self.root, run)
        scratch.drop_all()

    def orders(self) -> DataFrame:
        """All committed cleaned rows."""
        df = _read_runs(self.spark, self.root, "orders", None)
        if df is None:
            schema = ", ".join([
                "file_id bigint", "line_no int", "order_id string", "customer_id string",
                "product string", "amount double", "order_date date", "status string",
                "order_year_month string",
            ])
            return self.spark.createDataFrame([], schema)
        return df.select(*LANDED_ORDER_COLUMNS)

    def quarantined_orders(self) -> DataFrame:
        """All committed order lines with too many fields, as they landed: file_id, line_no, line, field_count.

        They are written and committed together with the batch's cleaned rows, so
        a line is in one of the two tables once, whatever was stopped or repeated.
        """
        df = _read_runs(self.spark, self.root, "quarantine", None)
        if df is None:
            return self.spark.createDataFrame([], "file_id bigint, line_no int, line string, field_count int")
        return df.where("kind = 'orders'").select("file_id", "line_no", "line", F.col("n_fields").alias("field_count"))
