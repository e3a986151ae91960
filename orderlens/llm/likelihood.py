"""Pseudo-likelihood of documents under a masked model of the corpus.

Every word is hidden in turn and predicted from the words on either side, first
its class, then the word within the class.  The most frequent words are a class
of their own, the others share one by their ending.  A small network, trained in
numpy on how often each class stands in each surrounding, predicts the class from
two words on either side.  The word within it follows from how often the corpus
has it after the word before and ahead of the word after, and, the less is known
of these pairs, from its own frequency.  The hidden place itself is not counted,
so a word or pair that stands nowhere else finds no support in itself.

Words and pairs are counted by 48 bits of their hashes, however many there are.  The
corpus is cut into blocks of whole documents.  Each block sends its distinct
hashes, split by range, to be added up, and gets back their totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import keep_batches_small
from orderlens.llm.training import Adam
from orderlens.llm.words import hashed_words, mix
from orderlens.plans import store

CLASSES, OWN_CLASS = 32, 20  # class 0 stands for the space around a text
OUTER = 4  # coarser classes of the second word on either side
SIZE, HIDDEN = 8, 32
BLOCK_WORDS = 1 << 20
BACK_OFF = 5.0  # a word's own frequency weighs as much as so many pairs
UNSEEN = 0.5  # added to every word's count
_KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # of a hash that is counted
_GROUP = 4_096  # counts that travel together
_BLOCK = "doc_ids array<long>, lengths binary, words binary, endings binary, tokens binary"


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed, all lowest bytes first, which suits small ones; their size in bytes comes before them."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    packed = data.as_py()
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; sorting hashes is many times as fast as what ``np.unique`` does when asked for no more."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _steps(keys: np.ndarray) -> np.ndarray:
    """The distances between keys in order, without the bits that no key has; their running sum tells keys apart as well."""
    return np.diff(keys, prepend=np.uint64(0)) >> np.uint64(16)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """The corpus as blocks of whole documents, stored once.

    A block has its documents' ids and numbers of words, its distinct words'
    hashes, the most frequent ones first, the class each would share by its
    ending, and for every place the number of its word among them.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, hashes, endings, held = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            words, first, tokens, times = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")  # frequent words get small numbers, which take less room
            number = np.empty(len(order), np.uint32)
            number[order] = np.arange(len(order), dtype=np.uint32)
            words, first, tokens = words[order], first[order], number[tokens]
            doc_ids = pa.concat_arrays(ids)
            # Words of one frequency stand in order of their hashes, so their distances take less room.
            columns = [np.concatenate(lengths).astype(np.int64), np.diff(words, prepend=np.uint64(0)), np.concatenate(endings)[first], tokens]
            return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), *(pa.array([_packed(c)], pa.binary()) for c in columns)],
                                   names=["doc_ids", "lengths", "words", "endings", "tokens"])

        for batch in batches:
            for words in hashed_words(batch["text"]):
                last = words.ends - 1
                ending = words.text[last].astype(np.uint64) * np.uint64(256) + words.text[np.maximum(last - 1, words.starts)] if len(last) else np.zeros(0, np.uint64)
                ids.append(batch["doc_id"].slice(words.first, len(words.counts)))
                lengths.append(words.counts)
                hashes.append(words.hashes)
                endings.append((1 + OWN_CLASS + mix(ending) % np.uint64(CLASSES - 1 - OWN_CLASS)).astype(np.uint8))
                held += len(words.hashes)
                if held >= BLOCK_WORDS:
                    yield block()
                    ids, lengths, hashes, endings, held = [], [], [], [], 0
        if ids:
            yield block()

    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _BLOCK)
    return store.staged(blocks.withColumn("block", F.monotonically_increasing_id()), "likelihood")


def _stored_words(data: pa.Scalar) -> np.ndarray:
    """The hashes of a stored block's distinct words."""
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


class Block(NamedTuple):
    """A block's words in a row, with two empty places before, between and after its documents."""

    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    places: np.ndarray  # where each token stands in the row
    hashes: np.ndarray  # of the row; 0 at empty places
    classes: np.ndarray

    @classmethod
    def read(cls, table: pa.RecordBatch | pa.Table, i: int, own: np.ndarray) -> Block:
        """``own`` has the hashes of the words with a class of their own, from class 1 on."""
        lengths, endings, tokens = (_unpacked(table[name][i], kind) for name, kind in (("lengths", np.int64), ("endings", np.uint8), ("tokens", np.uint32)))
        words = _stored_words(table["words"][i])
        class_of = endings.astype(np.int32)
        for k, word in enumerate(own):
            class_of[words == word] = k + 1
        places = np.arange(len(tokens)) + 2 * (np.repeat(np.arange(len(lengths)), lengths) + 1)
        hashes, classes = np.zeros(len(tokens) + 2 * len(lengths) + 2, np.uint64), np.zeros(len(tokens) + 2 * len(lengths) + 2, np.int32)
        hashes[places], classes[places] = words[tokens], class_of[tokens]
        return cls(lengths, words, tokens, places, hashes, classes)

    def surroundings(self) -> np.ndarray:
        """One number for the classes of the two words before and after each word."""
        outer = lambda c: np.where(c == 0, 0, 1 + (c > OWN_CLASS // 2) + (c > OWN_CLASS))
        at = lambda step: self.classes[self.places + step]
        return ((outer(at(-2)) * CLASSES + at(-1)) * CLASSES + at(1)) * OUTER + outer(at(2))

    def counted(self) -> Iterator[np.ndarray]:
        """Hashes of all that is counted, kind by kind.

        These are, for neighbours in the row, both words, the first word and the
        second's class, the first's class and the second word; then the distinct words.
        """
        pair = lambda kind, a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(kind)) & _KEPT_BITS
        before, after = self.hashes[:-1], self.hashes[1:]
        yield pair(1, before, after)
        yield pair(2, before, self.classes[1:])
        yield pair(3, after, self.classes[:-1])
        yield self.words & _KEPT_BITS

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes among them, in order, and how often each occurs."""
        keys, times = np.unique(np.concatenate(list(self.counted())), return_counts=True)
        # Every distinct word stands there once so far.
        np.add.at(times, np.searchsorted(keys, self.words & _KEPT_BITS), np.bincount(self.tokens, minlength=len(self.words)) - 1)
        return keys, times


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key; all are among the keys, which are in order."""
    order = np.argsort(wanted)  # neighbouring searches end close together
    found = np.empty(len(wanted), values.dtype)
    found[order] = values[np.searchsorted(keys, wanted[order])]
    return found


def _corpus_totals(blocks: DataFrame, own: np.ndarray) -> DataFrame:
    """(block, part, totals): how often each of a block's keys occurs in the corpus, in the keys' order."""
    bits = max(4, blocks.count().bit_length() - 1)  # about as many parts as blocks, so none outgrows a task

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, times = Block.read(batch, i, own).keys()
                cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                split = lambda values, form=lambda part: part: pa.array([_packed(form(values[a:b])) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.record_batch([pa.array([batch["block"][i].as_py()] * (1 << bits), pa.int64()), pa.array(range(1 << bits), pa.int32()), split(keys, _steps), split(times)],
                                      names=["block", "part", "keys", "times"])

    def added(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"]]
        distinct = _distinct(np.concatenate(keys))
        places, totals = [np.searchsorted(distinct, k) for k in keys], np.zeros(len(distinct), np.int64)
        for at, times in zip(places, table["times"]):
            totals[at] += _unpacked(times, np.int64)  # a block has each key once
        return table.select(["block", "part"]).append_column("totals", pa.array([_packed(totals[at]) for at in places], pa.binary()))

    asked_for = blocks.mapInArrow(asked, "block long, part int, keys binary, times binary")
    return asked_for.groupBy("part").applyInArrow(added, "block long, part int, totals binary")


def _vocabulary(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, and each class's number of distinct words and of places.

    Every distinct word is counted over the corpus, but only these sums leave the tasks.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, endings, tokens in zip(batch["words"], batch["endings"], batch["tokens"]):
                words = _stored_words(words).view(np.int64)
                n = np.bincount(_unpacked(tokens, np.uint32), minlength=len(words))
                yield pa.record_batch([pa.array(words), pa.array(_unpacked(endings, np.uint8).astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    def most_frequent(found: np.ndarray) -> np.ndarray:
        return found[np.lexsort((found[:, 0], -found[:, 2]))[:OWN_CLASS]]

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, sums = np.zeros((0, 3), np.int64), np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            rows = np.stack([batch[name].to_numpy().astype(np.int64) for name in ("word", "ending", "n")], axis=1)
            np.add.at(sums[0], rows[:, 1], 1)
            np.add.at(sums[1], rows[:, 1], rows[:, 2])
            frequent = most_frequent(np.concatenate([frequent, rows]))
        yield pa.record_batch([pa.array([frequent.tobytes()], pa.binary()), pa.array([sums.tobytes()], pa.binary())], names=["frequent", "sums"])

    counts = blocks.select("words", "endings", "tokens").mapInArrow(counted, "word long, ending int, n long")
    parts = counts.groupBy("word", "ending").agg(F.sum("n").alias("n")).mapInArrow(summed, "frequent binary, sums binary").collect()  # one short row a task
    frequent = most_frequent(np.concatenate([np.zeros((0, 3), np.int64), *(np.frombuffer(row.frequent, np.int64).reshape(-1, 3) for row in parts)]))
    distinct, places = sum((np.frombuffer(row.sums, np.int64).reshape(2, -1) for row in parts), np.zeros((2, CLASSES)))
    for k, (_, ending, n) in enumerate(frequent):
        distinct[[k + 1, ending]] += 1, -1
        places[[k + 1, ending]] += n, -n
    return frequent[:, 0].copy().view(np.uint64), distinct, places


def _class_counts(blocks: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each class stands in each surrounding; their number is fixed."""
    size = OUTER * CLASSES * CLASSES * OUTER * CLASSES

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                block = Block.read(batch, i, own)
                total += np.bincount(block.surroundings() * CLASSES + block.classes[block.places], minlength=size)
        parts = total.reshape(-1, _GROUP)
        yield pa.record_batch([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([_packed(p) for p in parts], pa.binary())], names=["part", "counts"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                totals[part] = totals.get(part, 0) + _unpacked(counts, np.int64)
        for part, counts in totals.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["part", "counts"])

    out = np.zeros((size // _GROUP, _GROUP), np.int64)
    for row in blocks.mapInArrow(counted, "part int, counts binary").repartition("part").mapInArrow(added, "part int, counts binary").collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)  # `size` numbers in all
    return out.reshape(-1, CLASSES)


def train_window_network(counts: np.ndarray, passes: int = 60, seed: int = 1) -> np.ndarray:
    """Log-probability of each class in each surrounding, from a network fitted to their counts."""
    draw = np.random.default_rng(seed)
    around = np.arange(len(counts))
    sides = np.stack([around // (OUTER * CLASSES * CLASSES), around // (OUTER * CLASSES) % CLASSES, around // OUTER % CLASSES, around % OUTER], axis=1)
    normal = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"vectors": normal(4, CLASSES, SIZE), "first": normal(4 * SIZE, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
         "second": normal(HIDDEN, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
    steps, of = Adam(p, 0.02), np.arange(4)

    def forward(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = p["vectors"][of, sides[part]].reshape(len(part), -1)
        hidden = np.tanh(x @ p["first"] + p["shift"])
        out = hidden @ p["second"] + p["bias"]
        out -= out.max(axis=1, keepdims=True)
        return x, hidden, out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    seen = np.flatnonzero(counts.sum(axis=1))
    for _ in range(passes):
        for part in np.array_split(draw.permutation(seen), max(1, len(seen) // 2_048)) if len(seen) else []:
            x, hidden, log_p = forward(part)
            n = counts[part].astype(np.float32)
            wrong = (np.exp(log_p) * n.sum(axis=1, keepdims=True) - n) / n.sum()
            back = wrong @ p["second"].T * (1 - hidden * hidden)
            to_vectors = np.zeros_like(p["vectors"])
            np.add.at(to_vectors, (of, sides[part]), (back @ p["first"].T).reshape(-1, 4, SIZE))
            steps.update({"second": hidden.T @ wrong, "bias": wrong.sum(axis=0), "first": x.T @ back, "shift": back.sum(axis=0), "vectors": to_vectors})
    return np.concatenate([forward(part)[2] for part in np.array_split(around, 16)])


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Score every text by how well its words follow from their neighbours.

    ``docs`` has doc_id and text.  Returns doc_id, n_words, log_likelihood (the
    sum of every word's log-probability given the words around it) and
    mean_log_likelihood (per word; comparable between lengths).  Null and blank
    texts have no words, a sum of 0 and no mean.  Texts that the corpus repeats
    support each other.
    """
    keep_batches_small(docs.sparkSession)  # a batch of blocks holds one, not all of a partition
    blocks = _word_blocks(docs)
    own, distinct, places = _vocabulary(blocks)
    log_p = train_window_network(_class_counts(blocks, own)).astype(np.float32)
    held = docs.sparkSession.sparkContext.broadcast((own, log_p, distinct, places))

    def scored(held_block: pa.Table, totals: pa.Table) -> pa.Table:
        own, log_p, distinct, places = held.value
        block = Block.read(held_block, 0, own)
        at, kind = block.places, block.classes[block.places]
        keys = _distinct(np.concatenate(list(block.counted())))
        total = np.concatenate([_unpacked(t, np.int64) for t in totals.sort_by("part")["totals"]]) - 1  # without the place itself
        pairs, class_after, class_before, alone = (_looked_up(keys, total, wanted) for wanted in block.counted())
        del keys, total
        alone = (alone[block.tokens] + UNSEEN) / (places[kind] - 1 + UNSEEN * distinct[kind])
        given = lambda pair, among: (pair + BACK_OFF * alone) / (among + BACK_OFF)
        within = (given(pairs[at - 1], class_after[at - 1]) + given(pairs[at], class_before[at])) / 2
        sums = np.concatenate([[0], np.cumsum(log_p[block.surroundings(), kind] + np.log(within))])
        ends = np.cumsum(block.lengths)
        score = sums[ends] - sums[ends - block.lengths]
        mean = pa.array(score / np.maximum(block.lengths, 1), mask=block.lengths == 0)
        return pa.table([held_block["doc_ids"].combine_chunks().flatten(), pa.array(block.lengths), pa.array(score), mean],
                        names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    return blocks.groupBy("block").cogroup(_corpus_totals(blocks, own).groupBy("block")).applyInArrow(
        scored, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"
    )
