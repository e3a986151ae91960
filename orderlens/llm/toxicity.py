"""Toxicity scores from a bidirectional gated recurrent network.

The network reads a text in overlapping windows of words.  A word's input adds
up a vector for the word and vectors for its characters: its beginnings of
several lengths and its ending, so an unseen form of a known stem still counts.  Attention pools the states of both directions
into one probability per window; the text's score is its highest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.memory import return_unused
from orderlens.llm.training import Adam, labelled_sample, sigmoid
from orderlens.llm.words import Words, hashed_words, mix

WINDOW, STEP = 32, 24  # words in a window, and from one window to the next
BEGINNINGS = range(3, 10)  # lengths in bytes
PARTS = len(BEGINNINGS) + 2
ROW_BITS = 16  # table rows shared by words, beginnings and endings
INPUT, STATE = 8, 8
TRAINING_DOCUMENTS = 4_000
_EMPTY_SCORE = 0.0


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every window; the last one of a text may run past its end."""
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    rows = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
    return rows, nth * STEP


def word_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place among the distinct words of a slice, and the table rows of the distinct words' parts.

    A part that a word is too short for takes the table's last row.
    """
    order = np.argsort(words.hashes)
    ranked = words.hashes[order]
    new = np.diff(ranked, prepend=~ranked[:1]) != 0
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    starts, ends = words.starts[order[new]], words.ends[order[new]]
    text = words.text | ((words.text >= 65) & (words.text <= 90)).astype(np.uint8) << 5  # A-Z count as a-z
    rows = np.full((len(starts), PARTS), 1 << ROW_BITS, np.int32)
    rows[:, 0] = ranked[new] >> np.uint64(64 - ROW_BITS)
    code, last = np.zeros(len(starts), np.uint64), len(text) - 1
    for length in range(1, BEGINNINGS[-1] + 1):
        code = code * np.uint64(1_000_003) + text[np.minimum(starts + length - 1, last)]
        if length in BEGINNINGS:
            fits = ends - starts >= length
            rows[fits, length - BEGINNINGS[0] + 1] = mix(code[fits] + np.uint64(length)) >> np.uint64(64 - ROW_BITS)
    ending = sum(text[np.maximum(ends - k, 0)].astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3))
    fits = ends - starts >= 3
    rows[fits, -1] = mix(ending[fits]) >> np.uint64(64 - ROW_BITS)
    return place, rows


class ToxicityNetwork:
    """Parameters and passes of the network; all arithmetic is float32."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.parameters = {
            "parts": normal((1 << ROW_BITS) + 1, INPUT) * np.float32(0.05),
            "out": normal(2 * STATE), "bias": np.full(1, -2, np.float32), "attend": normal(2 * STATE),
        }
        for side in "fb":  # forward and backward
            self.parameters |= {f"in_{side}": normal(INPUT, 3 * STATE), f"state_{side}": normal(STATE, 3 * STATE),
                                f"shift_{side}": np.zeros(3 * STATE, np.float32)}

    # -- passes ---------------------------------------------------------

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        """Vectors of words given by the table rows of their parts."""
        vectors = self.parameters["parts"][rows[:, 0]]
        for part in rows.T[1:]:
            vectors += self.parameters["parts"][part]
        return vectors

    def _read(self, projected: np.ndarray, taken: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each word of each window; ``projected`` holds the input part per distinct word."""
        weights = self.parameters[f"state_{side}"]
        gates, new = np.ascontiguousarray(weights[:, : 2 * STATE]), np.ascontiguousarray(weights[:, 2 * STATE :])
        state = np.zeros((len(taken), STATE), np.float32)
        states = np.empty((WINDOW, len(taken), STATE), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            given = projected[taken[:, t]]
            gate = state @ gates
            gate += given[:, : 2 * STATE]
            np.multiply(gate, 0.5, out=gate)
            np.tanh(gate, out=gate)  # the logistic function by way of tanh
            gate *= 0.5
            gate += 0.5
            update, reset = gate[:, :STATE], gate[:, STATE:]
            fresh = np.tanh((reset * state) @ new + given[:, 2 * STATE :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states

    def forward(self, vectors: np.ndarray, taken: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of windows; ``taken`` holds places in ``vectors``, -1 past the end of a text."""
        p = self.parameters
        vectors = np.concatenate([vectors, np.zeros((1, INPUT), np.float32)])
        steps = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate(
            [self._read(vectors @ p[f"in_{s}"] + p[f"shift_{s}"], taken, s, steps[s]) for s in "fb"], axis=2
        )
        weight = np.where(taken.T >= 0, states @ p["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(steps=steps, states=states, weight=weight, pooled=pooled, vectors=vectors)
        return pooled @ p["out"] + p["bias"]

    def gradients(self, rows: np.ndarray, taken: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch of windows."""
        p, kept = self.parameters, {}
        odds = self.forward(self.inputs(rows), taken, kept)
        wrong = ((sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        states, weight = kept["states"], kept["weight"]
        out = {"out": kept["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        to_pooled = wrong[:, None] * p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_logit = weight * (to_weight - (weight * to_weight).sum(axis=0))
        out["attend"] = np.einsum("tb,tbh->h", to_logit, states)
        to_states = weight[:, :, None] * to_pooled + to_logit[:, :, None] * p["attend"]
        to_vectors = np.zeros_like(kept["vectors"])
        for k, side in enumerate("fb"):
            weights = p[f"state_{side}"]
            own = to_states[:, :, k * STATE : (k + 1) * STATE]
            to_weights, carried = np.zeros_like(weights), np.zeros((len(taken), STATE), np.float32)
            to_given = np.zeros((len(kept["vectors"]), 3 * STATE), np.float32)
            for t, state, update, reset, fresh in reversed(kept["steps"][side]):
                total = carried + own[t]
                to_fresh = total * update * (1 - fresh * fresh)
                back = to_fresh @ weights[:, 2 * STATE :].T
                to_gates = np.concatenate([total * (fresh - state) * update * (1 - update), back * state * reset * (1 - reset)], axis=1)
                to_weights[:, 2 * STATE :] += (reset * state).T @ to_fresh
                to_weights[:, : 2 * STATE] += state.T @ to_gates
                carried = total * (1 - update) + back * reset + to_gates @ weights[:, : 2 * STATE].T
                np.add.at(to_given, taken[:, t], np.concatenate([to_gates, to_fresh], axis=1))
            out |= {f"state_{side}": to_weights, f"shift_{side}": to_given.sum(axis=0), f"in_{side}": kept["vectors"].T @ to_given}
            to_vectors += to_given @ p[f"in_{side}"].T
        out["parts"] = np.zeros_like(p["parts"])
        np.add.at(out["parts"], rows.T, to_vectors[:-1])
        return out

    # -- whole texts ----------------------------------------------------

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window probability of each text; 0 for a text without words."""
        scores = np.full(len(texts), _EMPTY_SCORE)
        for words in hashed_words(texts, fold_case=True):
            if len(words.hashes):
                place, rows = word_parts(words)
                vectors = self.inputs(rows)
                of, at = _windows(words.counts)
                for first in range(0, len(of), 2_048):
                    part = slice(first, first + 2_048)
                    odds = self.forward(vectors, taken_words(place, words.bounds, of[part], at[part]))
                    np.maximum.at(scores, words.first + of[part], sigmoid(odds.astype(np.float64)))
        return scores


def taken_words(place: np.ndarray, bounds: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the words of each window, -1 past the end of its text."""
    at = (bounds[rows] + starts)[:, None] + np.arange(WINDOW)
    return np.where(at < bounds[rows + 1][:, None], place[np.minimum(at, len(place) - 1)], -1)


def _evidence(known: list[tuple[Words, np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """How much more often each table row occurs in documents labelled 1, as log-odds."""
    counts = np.zeros((2, (1 << ROW_BITS) + 1))
    for words, place, rows in known:
        keys = np.sort((words.row_of_word()[:, None] * counts.shape[1] + rows[place]).ravel())
        keys = keys[np.diff(keys, prepend=-1) != 0]
        np.add.at(counts, (labels[words.first + keys // counts.shape[1]], keys % counts.shape[1]), 1)
    share = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    return np.clip(np.log(share[1] / share[0]), -3, 3) * (counts.sum(axis=0) >= 4)


def train_network(texts: pa.Array, labels: np.ndarray, rounds: int = 3, epochs: int = 3, seed: int = 1) -> ToxicityNetwork:
    """Fit the network on whole labelled texts.

    A label holds for a text, not for each of its windows.  Training takes the
    most telling windows of every text: first by the log-odds of the words'
    parts, which also start their vectors, then by the network's own scores.
    """
    network, draw = ToxicityNetwork(seed), np.random.default_rng(seed)
    if len(labels) == 0 or labels.min() == labels.max():
        network.parameters["out"][:] = 0
        network.parameters["bias"][:] = 4 if len(labels) and labels[0] else -4
        return network
    known = [(words, *word_parts(words)) for words in hashed_words(texts, fold_case=True) if len(words.hashes)]
    evidence = _evidence(known, labels)
    network.parameters["parts"][:, 0] = evidence / 4
    steps = Adam(network.parameters, 0.01)
    for turn in range(rounds):
        examples, truth = [], []
        for words, place, rows in known:
            of, at = _windows(words.counts)
            taken = taken_words(place, words.bounds, of, at)
            if turn:
                value = network.forward(network.inputs(rows), taken)
            else:
                value = np.where(taken >= 0, evidence[rows].sum(axis=1)[taken], -99).max(axis=1)
            order = np.lexsort((-value, of))
            rank = np.arange(len(of)) - np.searchsorted(of[order], of[order])
            label = labels[words.first + of[order]]
            chosen = (rank < 1) | (label == 0) & (draw.random(len(of)) < 0.05)
            # Table rows of each word's parts; past the end of a text there are none.
            examples.append(np.where(taken[order[chosen], :, None] >= 0, rows[taken[order[chosen]]], -1).astype(np.int32))
            truth.append(label[chosen])
        examples, truth = np.concatenate(examples), np.concatenate(truth)
        size = int(np.clip(len(truth) // 30, 64, 256))
        for _ in range(max(epochs, 20_000 // len(truth))):  # few examples are seen more often
            for part in np.array_split(draw.permutation(len(truth)), max(1, len(truth) // size)):
                rows = examples[part].reshape(-1, PARTS)
                inside = rows[:, 0] >= 0
                taken = np.where(inside, np.cumsum(inside) - 1, -1).reshape(len(part), WINDOW)
                steps.update(network.gradients(rows[inside], taken, truth[part]))
    return network


def toxicity_scorer(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Callable[[str | Column], Column]:
    """Train on labelled documents and return a function from a text column to its scores.

    ``docs`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1) and is
    all that the network learns from, on at most ``most`` of its documents.
    Null and blank texts score 0.  Without any labels, or with one kind only,
    all texts with words score alike.
    """
    sample = labelled_sample(docs, labels, "toxic", most).orderBy("doc_id", "text").toArrow()
    network = train_network(sample["text"], sample["label"].to_numpy().astype(np.int64))
    del sample
    return_unused()
    held = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(held.value.score(texts))

    return score
