"""Groups of documents whose word shingles overlap, found with parity sketches.

Each distinct shingle of a document flips one bit of a long sketch, so two
sketches differ in at most as many bits as the sets differ in shingles.  The
sketch is cut into pieces.  Similar sets differ in few shingles, hence in few
pieces, and must agree in one of the first pieces that are not empty, whatever
order the pieces are taken in as long as both documents use the same.  Joining
on these pieces therefore loses no pair; candidates are then verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import sketch
from orderlens.llm.words import Words, hashed_words, mix, row_slices, sequences
from orderlens.operators.components import connected_components
from orderlens.plans import store

NGRAM = 5
MIN_PERCENT = 80  # least intersection, in percent of the union
SHORT_SKETCH = 16  # 64-bit words of the sketch that filters candidate pairs
BAND_RATIO = 4  # largest size of a band over its smallest
FREQUENT_KEPT = 1 << 17  # frequent shingles that the order of pieces knows of
_FREQUENT_HERE = 4  # documents of one run of texts that make a shingle frequent there
_HEAT_BITS = 22

_HASH_BITS = np.uint64(54)  # the other ten bits number the documents of a slice
_HASH_MASK = np.uint64((1 << 54) - 1)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(words: Words, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted, and their number per document.

    A document with fewer than ``ngram`` words has all of them as its one shingle.
    """
    hashes, at = sequences(words, ngram)
    rows = words.row_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < ngram))
    if len(short):
        whole = [np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)))
                 for a, b in zip(words.bounds[short], words.bounds[short + 1])]
        hashes, rows = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([rows, short])
    keys = np.sort(rows.astype(np.uint64) << _HASH_BITS | hashes >> np.uint64(10))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    sizes = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(words.bounds) - 1)
    return keys & _HASH_MASK, sizes


def _frequent_shingles(texts: DataFrame, ngram: int) -> Broadcast:
    """A table that tells, for a shingle, roughly how many documents share it.

    Shingles that recur within a stretch of texts are counted over all
    documents and the most frequent ones kept.  The table only orders pieces,
    so what it misses costs time, never pairs.
    """

    def recurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            hashes = np.concatenate(held)
            held.clear()  # the hashes are many, so no second copy stays
            hashes.sort()
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            counts = np.diff(starts, append=len(hashes))
            often = counts >= _FREQUENT_HERE
            return pa.record_batch([hashes[starts][often].astype(np.int64), counts[often]], names=["shingle", "n"])

        for batch in batches:
            for words in hashed_words(batch["text"], fold_case=True):
                held.append(shingle_sets(words, ngram)[0])
                n += len(held[-1])
                if n > 1 << 22:
                    yield counted()
                    n = 0
        if n:
            yield counted()

    frequent = (
        texts.mapInArrow(recurring, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).toPandas()
    )
    heat = np.zeros(1 << _HEAT_BITS, np.uint8)
    places = frequent["shingle"].to_numpy(np.int64) >> (54 - _HEAT_BITS)
    np.maximum.at(heat, places, np.log2(frequent["n"].to_numpy(np.float64) + 1).astype(np.uint8))
    return texts.sparkSession.sparkContext.broadcast(heat)


def _pieces(shingles: np.ndarray, sizes: np.ndarray, heat: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of each document's sketch by which it meets similar ones, and their number.

    A document of ``a`` shingles differs from any similar one in at most
    ``a * (100 - p) / p`` shingles, so one more piece than that is enough.
    Pieces of rare shingles come first.  Sketches of one size band share their
    length; a document that may resemble one of the next band joins that too.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)
    upper = np.floor(np.log(np.maximum(sizes, 1) * 100 / min_percent) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)
    codes = mix(shingles.copy())
    hot = heat[shingles >> np.uint64(54 - _HEAT_BITS)]
    wanted = sizes * (100 - min_percent) // min_percent + 1
    found, owners = [], []
    for level, joins in ((band, sizes > 0), (band + 1, (upper > band) & (sizes > 0))):
        mine = joins[rows]
        if not mine.any():
            continue
        row, shingle = rows[mine], shingles[mine]
        bits = (2 * level[row] + 8).astype(np.uint64)  # 256 pieces, four times as many each band
        piece = shingle >> (_HASH_BITS - bits)
        starts = np.flatnonzero((np.diff(piece, prepend=~piece[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
        code = mix(np.bitwise_xor.reduceat(codes[mine], starts) + piece[starts] * np.uint64(64) + level[row[starts]].astype(np.uint64))
        rarity = np.minimum.reduceat(hot[mine], starts).astype(np.uint64)
        row = row[starts]
        order = np.argsort(row.astype(np.uint64) << _HASH_BITS | rarity << np.uint64(48) | code >> np.uint64(16))
        row, code = row[order], code[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        first = rank < wanted[row]
        found.append(code[first])
        owners.append(row[first])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    owner = np.concatenate(owners)
    return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _parity(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A short sketch per document: the parity of the shingles on each bit."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    bits = np.uint64(SHORT_SKETCH * 64)
    flips = np.bincount(rows * int(bits) + (mix(shingles + np.uint64(1)) % bits).astype(np.int64), minlength=len(sizes) * int(bits))
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _features(texts: DataFrame, heat: Broadcast, ngram: int, min_percent: int) -> DataFrame:
    """Per row: its number of shingles, two digests of the set, its short sketch and its pieces."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], fold_case=True):
                shingles, sizes = shingle_sets(words, ngram)
                ends = _bounds(sizes)
                sums = np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(7)), dtype=np.uint64)]).astype(np.uint64)
                more = np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(11)), dtype=np.uint64)]).astype(np.uint64)
                codes, counts = _pieces(shingles, sizes, heat.value, min_percent)
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(words.first, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                        pa.array((more[ends[1:]] - more[ends[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SHORT_SKETCH),
                                                 pa.array(_parity(shingles, sizes))),
                        pa.ListArray.from_arrays(pa.array(_bounds(counts).astype(np.int32)), pa.array(codes.view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "digest", "digest2", "sketch", "pieces"],
                )

    return texts.mapInArrow(
        rows, "doc_id long, n_shingles long, digest long, digest2 long, sketch array<long>, pieces array<long>"
    )


def _repeated_pieces(sets: DataFrame) -> DataFrame:
    """(piece, doc_id) for the pieces that more than one document may have."""
    pieces = sets.select("doc_id", "pieces")
    # Documents keep pieces with small codes, so these are scrambled to spread over the sketch.
    bits = sketch.repeated_cells(pieces, lambda batch: [mix(batch["pieces"].flatten().to_numpy().view(np.uint64))])

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["pieces"].flatten().to_numpy()
            owners = np.repeat(batch["doc_id"].to_numpy(), batch["pieces"].value_lengths().to_numpy())
            kept = sketch.maybe_repeated(bits.value, mix(codes.view(np.uint64)))
            yield pa.record_batch([codes[kept], owners[kept]], names=["piece", "doc_id"])

    return pieces.mapInArrow(repeated, "piece long, doc_id long")


def _may_link(a: str, b: str, min_percent: int) -> Column:
    """False where sizes or short sketches prove two sets too different."""
    apart = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SHORT_SKETCH))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * min_percent) & (
        apart * (100 + min_percent) <= (sizes[0] + sizes[1]) * (100 - min_percent)
    )


def _in_common(a: pa.Array, b: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of two text columns: shingles in both texts, and the sizes of the two sets added up."""
    lengths = pc.add(pc.binary_length(a), pc.binary_length(b)).to_numpy()
    common, total = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for first, last in row_slices(_bounds(lengths.astype(np.int64))):
        keys = []
        for texts in (a, b):
            for words in hashed_words(texts.slice(first, last - first), fold_case=True):
                shingles, sizes = shingle_sets(words, ngram)
                keys.append(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) << _HASH_BITS | shingles)
                total[first + words.first : first + words.first + len(sizes)] += sizes
        keys = np.sort(np.concatenate(keys))
        both = keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS
        common[first:last] = np.bincount(both.astype(np.int64), minlength=last - first)
    return common, total


def _verified(pairs: DataFrame, texts: DataFrame, ngram: int, min_percent: int) -> DataFrame:
    """The pairs (u, v) whose shingle sets overlap enough, counted exactly."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, total = _in_common(batch["a"], batch["b"], ngram)
            yield batch.filter(pa.array(common * 100 >= (total - common) * min_percent)).select(["u", "v"])

    wanted = pairs.select(F.explode(F.array("u", "v")).alias("doc_id"))
    held = sketch.maybe_among(texts.where("doc_id is not null and text is not null"), wanted, ["doc_id"])
    both = (
        pairs.join(held.withColumnsRenamed({"doc_id": "u", "text": "a"}), "u")
        .join(held.withColumnsRenamed({"doc_id": "v", "text": "b"}), "v")
    )
    return both.select("u", "v", "a", "b").mapInArrow(similar, "u long, v long")


def _in_different_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (u, v) that the groups found so far do not join."""
    of = {name: groups.select(F.col("node").alias(name), F.col("component").alias(f"_{name}")) for name in "uv"}
    both = pairs.select("u", "v").join(of["u"], "u", "left").join(of["v"], "v", "left")
    return both.where(F.coalesce("_u", "u") != F.coalesce("_v", "v")).select("u", "v")


def jaccard_components(docs: DataFrame, ngram: int = NGRAM, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: doc_id, n_shingles (distinct shingles of
    lower-cased words) and component_id, the smallest doc_id reachable over
    links.  Two documents link when their shingles in common are at least
    ``min_percent`` percent of those in either.

    Null and blank texts have no shingles and link to nothing.  Rows that share
    a doc_id count as one document.  Rows without a doc_id are returned without
    a component.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scratch = store.Scratch("near-duplicates")
    features = scratch.staged(_features(texts, _frequent_shingles(texts, ngram), ngram, min_percent))

    # Equal sets are one node of the graph from here on.
    known = features.where("doc_id is not null and n_shingles > 0")
    same_set = ["digest", "digest2", "n_shingles"]
    sets = known.groupBy(same_set).agg(F.min("doc_id").alias("first"))
    copies = known.select("doc_id", *same_set).join(sets, same_set).where("doc_id <> first")
    copies = scratch.staged(copies)
    nodes = known.join(copies, ["doc_id", *same_set], "left_anti")
    repeated = scratch.staged(_repeated_pieces(nodes))
    sketches = scratch.staged(nodes.select("doc_id", "n_shingles", "sketch"))
    documents = scratch.staged(features.select("doc_id", "n_shingles"))
    scratch.drop(features)  # most of it are pieces that one document has alone

    first = repeated.groupBy("piece").agg(F.min("doc_id").alias("u"), F.max("doc_id").alias("last")).where("u < last")
    pieces = scratch.staged(repeated.join(first.select("piece", "u"), "piece"))
    scratch.drop(repeated)

    # A document is compared with that of the first holders of its pieces which shares most of them ...
    pairs = pieces.where("u < doc_id").groupBy("u", F.col("doc_id").alias("v")).agg(F.count(F.lit(1)).alias("shared"))
    pairs = scratch.staged(pairs)
    tried = (
        pairs.join(sketches.alias("a"), F.col("u") == F.col("a.doc_id")).join(sketches.alias("b"), F.col("v") == F.col("b.doc_id"))
        .where(_may_link("a", "b", min_percent)).groupBy("v").agg(F.max_by("u", F.struct("shared", -F.col("u"))).alias("u"))
    )
    tried = scratch.staged(tried.select("u", "v"))
    links = scratch.staged(_verified(tried, texts, ngram, min_percent))
    groups = connected_components(links)

    # ... and then with those that have the same piece but are in another group so far.
    unjoined = scratch.staged(_in_different_groups(pairs, groups))
    holders = pieces.select("piece", "u", F.col("doc_id").alias("v"))
    mixed = sketch.maybe_among(holders, unjoined, ["u", "v"]).join(unjoined, ["u", "v"], "left_semi").select("piece").distinct()
    mixed = scratch.staged(mixed)
    apart = sketch.maybe_among(pieces.select("piece", "doc_id"), mixed, ["piece"]).join(mixed, "piece", "left_semi")
    apart = apart.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(sketches, "doc_id")
    apart = scratch.staged(apart.withColumn("component", F.coalesce("component", "doc_id")))
    a, b = apart.alias("a"), apart.alias("b")
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    more = a.join(
        b,
        (F.col("a.piece") == F.col("b.piece")) & (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b", min_percent),
    ).groupBy(
        F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v"), F.least("a.component", "b.component").alias("low"),
        F.greatest("a.component", "b.component").alias("high"), F.least(*sizes).alias("less"), (sizes[0] + sizes[1]).alias("total"),
    ).agg(F.count(F.lit(1)).alias("shared"))
    # Similar documents differ in a bounded number of pieces, so they share all the others of those kept.
    differing = F.floor(F.col("total") * (100 - min_percent) / (100 + min_percent))
    more = more.where(F.col("shared") >= F.floor(F.col("less") * (100 - min_percent) / min_percent) + 1 - differing)
    more = scratch.staged(more.join(tried, ["u", "v"], "left_anti"))
    scratch.drop(pieces, apart)
    # One pair may join two groups; the others between them are looked at only if they are still apart.
    best = more.groupBy("low", "high").agg(F.max_by(F.struct("u", "v"), F.struct("shared", "u", "v")).alias("pair")).select("pair.*")
    best = scratch.staged(best)
    links = scratch.staged(links.union(_verified(best, texts, ngram, min_percent)))
    groups = connected_components(links)
    rest = _in_different_groups(more.join(best, ["u", "v"], "left_anti"), groups)
    rest = scratch.staged(rest)
    links = links.union(_verified(rest, texts, ngram, min_percent)).union(copies.select(F.col("first").alias("u"), F.col("doc_id").alias("v")))

    groups = connected_components(links)
    return documents.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
