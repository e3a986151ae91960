"""Stored tables that batches of rows are merged into by key.

A table is divided into parts by a hash of its key.  A merge reads and rewrites
only the parts that its rows fall into; all others stay in the folders where
earlier runs wrote them.  Every run commits a list of where each part is now, so
readers see a merge whole or not at all, and a stopped one is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.plans import store

_PLACES = "part int, parts int, run string"


class KeyedTable:
    """A table under ``root`` whose rows with the same ``key`` are reduced by ``combine``.

    ``combine`` takes and returns rows of ``schema`` and must not mind in which
    order or grouping rows reach it.  ``parts`` is fixed once the table exists;
    choose it so that one task can hold a part.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, combine: Callable[[DataFrame], DataFrame], parts: int = 64):
        self.spark, self.root, self.key, self.schema, self.combine, self.parts = spark, root, key, schema, combine, parts

    def places(self, before: str | None = None) -> dict[int, str]:
        """The folder of every part that has rows, as of the latest run (or the latest one before ``before``)."""
        run = store.latest_run(self.spark, self.root, before)
        if run is None:
            return {}
        rows = self.spark.read.schema(_PLACES).parquet(store.run_path(self.root, run, "places")).collect()  # one row a part
        if any(row.parts != self.parts for row in rows):
            raise ValueError(f"the table under {self.root} is divided into {rows[0].parts} parts, not {self.parts}")
        return {row.part: f"{store.run_path(self.root, row.run, 'rows')}/part={row.part}" for row in rows}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(self, rows: DataFrame, run_id: str) -> None:
        """Merge ``rows`` as run ``run_id``; nothing happens if that run is committed already.

        Run ids must sort in the order of the merges.
        """
        if store.is_committed(self.spark, self.root, run_id):
            return
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        touched = [row[0] for row in rows.select(part).distinct().collect()]  # at most ``parts`` numbers
        places = self.places(before=run_id)
        if touched:
            known = self._read([places[p] for p in touched if p in places])
            merged = self.combine(known.unionByName(rows.select(*self.schema.names))).withColumn("part", part)
            merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(store.run_path(self.root, run_id, "rows"))
        runs = {p: folder.split("/")[-3] for p, folder in places.items()} | dict.fromkeys(touched, run_id)
        manifest = self.spark.createDataFrame([(p, self.parts, run) for p, run in runs.items()], _PLACES)
        store.write_table(manifest.coalesce(1), self.root, run_id, "places")
        store.commit(self.spark, self.root, run_id)

    def read(self) -> DataFrame:
        """All rows as of the latest committed merge."""
        return self._read(list(self.places().values()))
