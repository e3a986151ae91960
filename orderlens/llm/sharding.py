"""A uniform shuffle of rows into shards of exact size.

Dealing rows to shards one by one gives sizes that vary.  Here the number of
rows that each part of the table sends to each shard is drawn first, from the
hypergeometric law that a perfect shuffle follows.  Every part then permutes its
rows and deals them out by these numbers, and every shard permutes what it got.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans import store

SHARDS = 16
PART_ROWS = 20_000  # rows that are permuted together, on average


def _draw(chance: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good ones."""
    total = good + bad
    if total < 10**9:
        return int(chance.hypergeometric(good, bad, n))
    # numpy's sampler ends here; at this size the law is a normal one to within rounding.
    spread = np.sqrt(n * (good / total) * (bad / total) * ((total - n) / (total - 1)))
    return int(np.clip(round(chance.normal(n * good / total, spread)), max(0, n - bad), min(n, good)))


def communication_matrix(parts: Sequence[int], shards: Sequence[int], seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; rows add up to ``parts``, columns to ``shards``."""
    chance, room, matrix = np.random.default_rng(seed), list(shards), []
    for size in parts:
        left, sent = size, []
        for k, mine in enumerate(room):
            sent.append(_draw(chance, mine, sum(room[k + 1 :]), left) if left else 0)
            left -= sent[-1]
        room = [r - s for r, s in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 1, part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Shard sizes differ by at most one row and every arrangement is equally
    likely.  A rerun over the same files gives the same shards: the random order
    comes from a hash of each row's columns, so they must be hashable, and only
    rows equal in all of them are interchangeable.  Nulls are ordinary values.
    An empty table gives an empty result.
    """
    columns = df.columns
    own = [F.col(f"`{name}`") for name in columns]
    rows = df.select(F.struct(*own).alias("row"), F.xxhash64(F.lit(seed), *own).alias("order"), F.xxhash64(F.lit(seed + 1), *own).alias("again"))
    total = df.count()
    parts = max(1, -(-total // part_rows))
    # Copies of a row have the same hash; monotonic ids keep a large group of them from meeting in one part.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("order", F.monotonically_increasing_id() % 1024), F.lit(parts)).cast("int"))
    rows = store.staged(rows, "sharding")
    sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}  # one row for each part
    wanted = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], wanted, seed)
    ends = df.sparkSession.createDataFrame([(p, np.cumsum(sent).tolist()) for p, sent in enumerate(matrix)], "part int, ends array<long>")

    dealt = rows.withColumn("nth", F.row_number().over(Window.partitionBy("part").orderBy("order", "again")))
    dealt = dealt.join(F.broadcast(ends), "part")  # `shards` numbers for each part
    dealt = dealt.withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("nth"))))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("again", "nth"), F.lit(max(1, parts // shards))).cast("int"))
    dealt = store.staged(dealt.select("row", "again", "part", "nth", "shard", "bucket"), "sharding")
    counts = dealt.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("again", "part", "nth")) - 1
    return dealt.withColumn("place", place).join(before, ["shard", "bucket"]).select(
        "row.*", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot")
    )
