"""The size of the Arrow batches in which Spark hands rows to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def keep_batches_small(spark: SparkSession) -> None:
    """Hand rows over in batches of about ``BATCH_BYTES``, from now on in this session.

    Spark fills a batch up to 10,000 rows or 64 MB and doubles its buffers while it
    grows, outside the heap and once per running task.  Long texts would take most of
    an executor's memory that way.  No row is split, so a longer one is a batch alone.
    The setting holds for the session because results are computed when they are read.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
