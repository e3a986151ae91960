"""Removal of passages that already stand in an earlier document.

Text is compared in windows of consecutive words.  A first pass sketches, per
document, an anchor for every window: the smallest hash of a few consecutive
words inside it.  Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so the anchors are far fewer than the windows and their
estimated counts never fall below the windows' own.  A second pass groups only
the windows whose anchor is estimated to repeat, exactly, by a hash of all
their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import sketch
from orderlens.llm.words import Words, hashed_words, mix, sequences
from orderlens.plans import store

WINDOW = 50
ANCHOR_WORDS = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and first word of every window of one document."""
    _, at = sequences(words, window)
    if not len(at):
        return np.zeros(0, np.uint64), at
    runs = np.zeros(len(words.hashes) - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):  # a plain weighted sum: runs over document ends are never inside a window
        runs += words.hashes[k : k + len(runs)] * np.uint64(2 * k * k + 4 * k + 3)
    return _sliding_min(mix(runs), window - ANCHOR_WORDS + 1)[at], at


def _anchors(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Distinct anchors of each document, scrambled to spread over the sketch."""
    for words in hashed_words(batch["text"]):
        anchors, at = _windows(words, window)
        rows = words.row_of_word()[at]
        new = (np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(rows, prepend=-1) != 0)
        anchors, rows = anchors[new], rows[new]
        order = np.lexsort((anchors, rows))
        anchors, rows = anchors[order], rows[order]
        new = (np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(rows, prepend=-1) != 0)
        yield mix(anchors[new])


def _repeated_starts(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, _starts): the windows of each document that also stand in an earlier one."""
    bits = sketch.repeated_cells(texts, lambda batch: _anchors(batch, window))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in hashed_words(batch["text"]):
                anchors, at = _windows(words, window)
                if not len(at):
                    continue
                kept = sketch.maybe_repeated(bits.value, mix(anchors))
                hashes = sequences(words, window)[0][kept]
                rows = words.row_of_word()[at[kept]]
                start = (at[kept] - words.bounds[rows]).astype(np.int32)
                yield pa.record_batch([hashes.view(np.int64), ids[words.first + rows], start], names=["window", "doc_id", "start"])

    scratch = store.Scratch("repeated-passages")
    windows = scratch.staged(texts.mapInArrow(candidates, "window long, doc_id long, start int"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    starts = scratch.staged(
        windows.join(first, "window").where("doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("start").alias("_starts"))
    )
    scratch.drop(windows)
    return starts


def _kept_words(words: list[bytes], starts: np.ndarray, window: int) -> list[bytes]:
    """The words that no window in ``starts`` covers."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _cut(window: int):
    """Column function from a text and its repeated windows to what is left of it."""

    @F.arrow_udf("text string, n_words long, n_removed long, kept_sha256 string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        left, n_words, n_removed, digests = [], [], [], []
        for text, found in zip(texts, starts):
            text = text.as_py()
            words = kept = (text or "").encode().split()
            if found.is_valid:
                at = found.values.to_numpy().astype(np.int64)
                kept = _kept_words(words, at[at + window <= len(words)], window)  # rows that share an id may differ in length
            joined = b" ".join(kept)
            left.append(text if len(kept) == len(words) else joined.decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(joined).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(left, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
            names=["text", "n_words", "n_removed", "kept_sha256"],
        )

    # A filter on the result would otherwise be moved ahead and cut every text again, in Python processes of its own.
    return cut.asNondeterministic()


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller doc_id.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  Returns its rows with
    the text that is left, n_words (before), n_removed and kept_sha256, a digest
    of the words kept, joined by single spaces.  A text that loses words is its
    kept words joined that way; any other text stays as it is.  Columns that
    already have one of these names are replaced.

    Windows are judged on the texts given, not on what is left of them.  A null
    text stays null and has no words.  Rows that share a doc_id are the same
    document, so copies among them stay; rows without a doc_id stay whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    starts = _repeated_starts(texts, window).withColumnRenamed("doc_id", "_of")
    # Only texts that may lose words are shuffled to meet their windows.
    may_lose = sketch.may_occur([docs["doc_id"].cast("long")], starts.select("_of"))
    joined = docs.where(may_lose).join(starts, docs["doc_id"] == F.col("_of"), "left").drop("_of")
    joined = joined.union(docs.where(~may_lose).withColumn("_starts", F.lit(None).cast("array<int>")))
    joined = joined.withColumn("_left", _cut(window)("text", "_starts"))
    added = ["n_words", "n_removed", "kept_sha256"]
    kept = [F.col("_left.text").alias("text") if name == "text" else F.col(name) for name in docs.columns if name not in added]
    return joined.select(*kept, *(f"_left.{name}" for name in added))
