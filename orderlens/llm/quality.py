"""Quality scores from random-indexing word vectors and a two-layer network.

Random indexing gives every word a fixed sparse vector of a few random +1 and -1
entries.  A word's meaning vector is the sum of its neighbours' fixed vectors
over the whole corpus, which Spark adds up partition by partition.  A document
pools the vectors of its words; a small network trained on labelled documents
turns that into a probability, whose sharpness is then calibrated on documents
the network has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.training import Adam, labelled_sample, sigmoid
from orderlens.llm.words import Words, hashed_words, mix

ROW_BITS, SIZE = 13, 32  # rows of the table of word vectors, and entries of a vector
ENTRIES = 4  # entries of a fixed vector that are not zero
HIDDEN = 24
TRAINING_DOCUMENTS = 10_000
_GROUP = 256  # table rows that travel together


def _tokens(words: Words) -> np.ndarray:
    """Two table rows per word: one for the word, one for its last two bytes and its first one's kind."""
    text, last, first = words.text, words.ends - 1, words.starts
    kind = np.select([text[first] < 48, text[first] < 58, text[first] < 65, text[first] < 91, text[first] < 97, text[first] < 123], range(6), 6)
    before = np.where(last > first, text[np.maximum(last - 1, 0)], 0)
    shape = mix(((kind * 256 + text[last]) * 256 + before).astype(np.uint64))
    return np.stack([words.hashes >> np.uint64(64 - ROW_BITS), shape >> np.uint64(64 - ROW_BITS)], axis=1).astype(np.int64)


def _fixed_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every row's fixed vector."""
    draw = np.random.default_rng(7)
    places = np.argsort(draw.random((1 << ROW_BITS, SIZE)), axis=1)[:, :ENTRIES]
    return places, draw.choice([-1.0, 1.0], (1 << ROW_BITS, ENTRIES))


def _neighbour_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's sum of its neighbours' fixed vectors over one partition."""
    places, signs = _fixed_vectors()
    table = np.zeros((1 << ROW_BITS) * SIZE)
    for batch in batches:
        for words in hashed_words(batch["text"]):
            rows, of = _tokens(words), words.row_of_word()
            together = np.flatnonzero(of[1:] == of[:-1])
            for mine, other in ((rows[together], rows[together + 1, 0]), (rows[together + 1], rows[together, 0])):
                for part in mine.T:
                    at = part[:, None] * SIZE + places[other]
                    table += np.bincount(at.ravel(), signs[other].ravel(), minlength=len(table))
    parts = table.astype(np.float32).reshape(-1, _GROUP * SIZE)
    yield pa.record_batch([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([x.tobytes() for x in parts], pa.binary())], names=["part", "sums"])


def _added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
    for part, total in totals.items():
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all table rows, from every word of every text; 2 MB whatever the corpus."""
    summed = texts.mapInArrow(_neighbour_sums, "part int, sums binary").repartition("part").mapInArrow(_added_up, "part int, sums binary")
    table = np.zeros(((1 << ROW_BITS) // _GROUP, _GROUP * SIZE))
    for row in summed.collect():  # one row for each 256 of the table's rows
        table[row.part] = np.frombuffer(row.sums)
    table = table.reshape(-1, SIZE)
    places, signs = _fixed_vectors()
    own = np.zeros_like(table)
    np.put_along_axis(own, places, signs / np.sqrt(ENTRIES), axis=1)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return np.concatenate([table / np.maximum(length, 1), own], axis=1).astype(np.float32)


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean vectors of each text's words and of their shapes, its length and its share of doubled words.

    A text without words has zeros.
    """
    out = np.zeros((len(texts), 2 * vectors.shape[1] + 2), np.float32)
    for words in hashed_words(texts):
        held = np.flatnonzero(words.counts)
        if len(held):
            counts = words.counts[held, None].astype(np.float32)
            same = np.append(words.hashes[1:] == words.hashes[:-1], False)
            doubled = np.add.reduceat(same, words.bounds[held], dtype=np.float32)[:, None] / counts
            sums = [np.add.reduceat(vectors[part], words.bounds[held], axis=0) / counts for part in _tokens(words).T]
            out[words.first + held] = np.concatenate([*sums, np.log(counts) / 10, doubled], axis=1)
    return out


class QualityNetwork:
    """Two layers over a pooled document vector; probabilities are calibrated by one temperature."""

    def __init__(self, inputs: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.parameters = {
            "first": (draw.standard_normal((inputs, HIDDEN)) / np.sqrt(inputs)).astype(np.float32), "shift": np.zeros(HIDDEN, np.float32),
            "second": (draw.standard_normal(HIDDEN) / np.sqrt(HIDDEN)).astype(np.float32), "bias": np.zeros(1, np.float32),
        }
        self.mean, self.scale, self.temperature = 0.0, 1.0, 1.0

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        p = self.parameters
        return np.tanh((vectors - self.mean) / self.scale @ p["first"] + p["shift"]) @ p["second"] + p["bias"]

    def score(self, vectors: np.ndarray) -> np.ndarray:
        return sigmoid(self.odds(vectors).astype(np.float64) / self.temperature)

    def fit(self, vectors: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 1) -> QualityNetwork:
        """Train on four fifths of the rows; choose the temperature on the rest."""
        p, draw = self.parameters, np.random.default_rng(seed)
        if len(labels) == 0 or labels.min() == labels.max():
            p["second"][:] = 0
            p["bias"][:] = 4 if len(labels) and labels[0] else -4
            return self
        self.mean, self.scale = vectors.mean(axis=0), vectors.std(axis=0) + 1e-3
        aside = draw.random(len(labels)) < 0.2
        given, truth = ((vectors - self.mean) / self.scale)[~aside], labels[~aside]
        steps = Adam(p, 0.005)
        for _ in range(max(epochs, 60_000 // max(1, len(truth)))):  # few examples are seen more often
            for part in np.array_split(draw.permutation(len(truth)), max(1, len(truth) // 128)):
                x = given[part]
                hidden = np.tanh(x @ p["first"] + p["shift"])
                wrong = ((sigmoid(hidden @ p["second"] + p["bias"]) - truth[part]) / len(part)).astype(np.float32)
                back = wrong[:, None] * p["second"] * (1 - hidden * hidden)
                steps.update({"first": x.T @ back + 1e-4 * p["first"], "shift": back.sum(axis=0), "second": hidden.T @ wrong, "bias": wrong.sum(keepdims=True)})
        if aside.any():
            odds, truth = self.odds(vectors[aside]).astype(np.float64), labels[aside]
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.mean(np.logaddexp(0, np.where(truth == 1, -odds, odds) / t)) for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])
        return self


def quality_scorer(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Callable[[str | Column], Column]:
    """Train on labelled documents and return a function from a text column to its scores.

    ``docs`` has doc_id and text; ``labels`` has doc_id and quality (0 or 1) and
    is all that the network learns from, on at most ``most`` of its documents.
    Word vectors come from all texts.  Null and blank texts all get the score of
    a text without words.  Without any labels, or with one kind only, all scores
    are alike.
    """
    vectors = word_vectors(docs.select("text"))
    sample = labelled_sample(docs, labels, "quality", most).orderBy("doc_id", "text").toArrow()
    features = pooled(vectors, sample["text"])
    network = QualityNetwork(features.shape[1]).fit(features, sample["label"].to_numpy().astype(np.int64))
    held = docs.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors, network = held.value
        return pa.array(network.score(pooled(vectors, texts)))

    return score
