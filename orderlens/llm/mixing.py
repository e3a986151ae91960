"""Mixing of documents so that each source reaches a target amount of words.

A document may belong to several sources.  Documents are added up by the set of
sources they belong to; a minimum-cost flow then routes the words of each set to
the quotas of its sources, and a repetition costs more than a first use.  The
words a set gives are taken from its documents in a random but fixed order.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import count_words
from orderlens.plans import store

MOST_USES = 2
_ORDER_BUCKETS = 4096


def min_cost_flow(supply: Mapping[tuple, int], quotas: Mapping[str | None, float], most_uses: int = MOST_USES) -> dict[tuple, int]:
    """Words taken from each set of sources so that quotas are filled with as little repetition as can be.

    ``supply`` has the words of each set, ``quotas`` those wanted of each source.
    A set can be used ``most_uses`` times; the nth use of a word costs n * n.
    """
    sets, sources = list(supply), list(quotas)
    n = len(sets) + len(sources) + 2
    start, end = n - 2, n - 1
    arcs: list[list[int]] = []  # from, to, room, cost; each arc is followed by its reverse

    def arc(a: int, b: int, room: int, cost: int) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for i, members in enumerate(sets):
        for use in range(1, most_uses + 1):
            arc(start, i, supply[members], use * use)
        for source in members:
            if source in quotas:
                arc(i, len(sets) + sources.index(source), most_uses * supply[members], 0)
    for k, source in enumerate(sources):
        arc(len(sets) + k, end, round(quotas[source]), 0)
    while True:
        cost, by = [float("inf")] * n, [-1] * n
        cost[start], changed = 0, True
        while changed:  # shortest path with negative arcs
            changed = False
            for k, (a, b, room, price) in enumerate(arcs):
                if room > 0 and cost[a] + price < cost[b]:
                    cost[b], by[b], changed = cost[a] + price, k, True
        if by[end] < 0:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node]][0]
        room = min(arcs[k][2] for k in path)
        for k in path:
            arcs[k][2] -= room
            arcs[k ^ 1][2] += room
    taken = dict.fromkeys(sets, 0)
    for k in range(0, len(arcs), 2):
        if arcs[k][0] == start:
            taken[sets[arcs[k][1]]] += arcs[k + 1][2]
    return taken


def capped_shares(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most_uses: int = MOST_USES) -> dict[str | None, float]:
    """Share ``total`` by weight; what exceeds ``most_uses`` times a source's size goes to the others."""
    shares, open_sources, left = {}, set(sizes), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most_uses * sizes[s]}
        shares |= {s: float(most_uses * sizes[s]) if s in full else weights[s] * unit for s in open_sources}
        if not full:
            break
        left -= sum(shares[s] for s in full)
        open_sources -= full
    return shares


def sized_documents(docs: DataFrame, members: Column) -> DataFrame:
    """(doc_id, members, size): the sources of each document, an array, and its words; stored once."""
    words = F.arrow_udf(count_words, "long")
    return store.staged(docs.select(F.col("doc_id").cast("long"), F.array_sort(F.array_distinct(members)).alias("members"), words("text").alias("size")), "mixing")


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source; the number of sources is small, as each has a weight of its own."""
    rows = sized.select(F.explode("members").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size")).collect()
    return {row["source"]: row["size"] for row in rows}


def mix_documents(sized: DataFrame, quotas: Mapping[str | None, float], most_uses: int = MOST_USES, seed: int = 1) -> DataFrame:
    """Choose how many words of each document the mix takes, repeats counted.

    ``sized`` comes from :func:`sized_documents`, ``quotas`` has the words wanted
    of each source.  Returns ``sized`` with a column ``taken``, at most
    ``most_uses`` times the size.  All but one document of a set of sources are
    taken a whole number of times.  Documents without words or without a source
    that has a quota give nothing.  A rerun takes the same.
    """
    spark = sized.sparkSession
    supply = {tuple(row["members"]): row["size"] for row in sized.groupBy("members").agg(F.sum("size").alias("size")).where("members is not null").collect()}
    taken = min_cost_flow(supply, quotas, most_uses)
    plan = [{"members": list(members), "uses": taken[members] // max(size, 1), "rest": taken[members] % max(size, 1)} for members, size in supply.items()]
    # From an Arrow table, which executors read without Python processes; those would stay and keep their memory.
    amounts = spark.createDataFrame(pa.Table.from_pylist(plan, pa.schema([("members", pa.list_(pa.string())), ("uses", pa.int64()), ("rest", pa.int64())])))

    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.withColumn("_order", order).withColumn("_bucket", F.pmod(F.shiftright("_order", 40), F.lit(_ORDER_BUCKETS)))
    buckets = placed.groupBy("members", "_bucket").agg(F.sum("size").alias("_sum"))
    before = buckets.select("members", "_bucket", (F.sum("_sum").over(Window.partitionBy("members").orderBy("_bucket")) - F.col("_sum")).alias("_before"))
    inside = Window.partitionBy("members", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(before, ["members", "_bucket"], "left").join(F.broadcast(amounts), "members", "left")  # one row for each set of sources
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("_before") - F.col("_inside")))
    return joined.select(*sized.columns, F.coalesce(F.col("uses") * F.col("size") + extra, F.lit(0)).alias("taken"))
