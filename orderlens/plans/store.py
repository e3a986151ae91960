"""Publishing tables so that readers never see half-written output.

A job writes all its tables into a fresh folder ``<root>/runs/<run_id>/`` and
then creates an empty marker file ``<root>/_commits/<run_id>``.  Creating a
file is atomic on HDFS and object stores, so a run is either visible whole or
not at all; readers take the latest committed run.  A job stopped part-way
leaves an uncommitted folder that no reader ever looks at, and a rerun simply
writes and commits a new run.

Run ids sort in commit order: a caller-given sequence number (a micro-batch
id) or a UTC timestamp with a random suffix.

Files live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    A session that names none writes under its warehouse folder, which every
    executor of a Spark installation can read as well.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch").rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared root."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/orderlens/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet into a fresh shared folder and read back.

    Later steps neither repeat its computation nor depend on the executors
    that did it.
    """
    return Scratch(name).staged(df)


class Scratch:
    """Intermediate tables of one job, removed as soon as nothing reads them any more.

    Every table gets a fresh folder named here, and ``drop`` removes only those.
    Drop a table after what was computed from it is itself written: a DataFrame
    that still reads it would fail.
    """

    def __init__(self, name: str):
        self._name = name
        self._paths: dict[DataFrame, str] = {}

    def staged(self, df: DataFrame) -> DataFrame:
        """``df`` written once as Parquet into a fresh shared folder and read back."""
        path = new_workspace(df.sparkSession, self._name)
        df.write.parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``staged`` returned."""
        for table in tables:
            fs, p = _fs(table.sparkSession, self._paths.pop(table))
            fs.delete(p, True)

    def drop_all(self) -> None:
        """Remove every table that ``staged`` returned and that is still there."""
        self.drop(*self._paths)


def new_run_id() -> str:
    """A run id that sorts after earlier ones: UTC time to the microsecond and a random suffix."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def sequence_id(n: int) -> str:
    """A run id for sequence number ``n`` (zero-padded so ids sort numerically)."""
    return f"{n:015d}"


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    """Folder of a run, or of one of its tables."""
    base = f"{root}/runs/{run_id}"
    return base if table is None else f"{base}/{table}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commit(spark: SparkSession, root: str, run_id: str) -> None:
    """Make a run visible by creating its commit marker (idempotent)."""
    fs, p = _fs(spark, f"{root}/_commits/{run_id}")
    if not fs.exists(p):
        fs.create(p, False).close()


def is_committed(spark: SparkSession, root: str, run_id: str) -> bool:
    """True when the run is visible to readers."""
    return exists(spark, f"{root}/_commits/{run_id}")


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of the committed runs, oldest first."""
    fs, p = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def latest_run(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The latest committed run id, optionally only among ids sorting before ``before``."""
    runs = [r for r in committed_runs(spark, root) if before is None or r < before]
    return runs[-1] if runs else None


def write_table(df: DataFrame, root: str, run_id: str, table: str) -> str:
    """Write ``df`` as Parquet into the run's folder, replacing an earlier attempt.

    Tables are kept for long and read often, so they are compressed more tightly than by default.
    """
    path = run_path(root, run_id, table)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return path


def read_table(spark: SparkSession, root: str, run_id: str, table: str) -> DataFrame:
    """A table of a run."""
    return spark.read.parquet(run_path(root, run_id, table))


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the latest committed run; an error when nothing is committed."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return read_table(spark, root, run, table)
