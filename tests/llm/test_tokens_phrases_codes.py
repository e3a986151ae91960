"""Token index, phrase collocations and vector codes against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm import encoding, phrases, token_index, vector_codes
from orderlens.llm.encoding import TextEncoder
from orderlens.llm.memory import return_unused
from orderlens.llm.token_index import WaveletMatrix
from orderlens.plans import store


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 1)])
def test_stretches_give_the_ids_of_whole_texts(name, end_id):
    # Texts made up of what tokenizers treat in special ways.
    signs = ["a", "b", " ", "  ", ",", ".", "'", "s", "\n", "é", " ", "　", "1", "<|endoftext|>", "|", "×", "日", "́", "\x1f", "\t", "İ"]
    pick = random.Random(5)
    texts = [None, "", *("".join(pick.choices(signs, k=pick.randrange(1, 14))) for _ in range(3000))]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name), end_id)
    for first, ids, bounds in encoder.encode(pa.array(texts)):
        for k in range(len(bounds) - 1):
            expected = tokenizer.encode(texts[first + k] or "", add_special_tokens=False).ids + [end_id]
            assert ids[bounds[k] : bounds[k + 1]].tolist() == expected, texts[first + k]


def test_known_stretches_are_looked_up_once_for_several_slices(monkeypatch):
    monkeypatch.setattr(encoding, "SLICE_BYTES", 40)
    encoder, looked_up = TextEncoder(tokenizer_path("byte_bpe_50k.json"), 0), []
    monkeypatch.setattr(encoder, "_numbers_of", lambda stretches, find=encoder._numbers_of: looked_up.append(len(stretches)) or find(stretches))
    texts = ["the cat, the dog", None, "the dog and a cat", "the end", "", "a cat", *[""] * 50] * 2
    runs = list(encoder.encode(pa.array(texts)))
    assert len(runs) > 2 * len(looked_up)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = [ids[a:b].tolist() for _, ids, bounds in runs for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


def test_looking_up_few_stretches_takes_little_room_however_many_are_known():
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), 1)
    list(encoder.encode(pa.array([" ".join(map(str, range(200_000)))])))
    usual = pa.default_memory_pool()
    watched = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(watched)
    try:
        (_, ids, _), = encoder.encode(pa.array(["17 4 199999"]))
    finally:
        pa.set_memory_pool(usual)
    assert ids.tolist() == [*Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode("17 4 199999", add_special_tokens=False).ids, 1]
    assert watched.max_memory() < 5 << 20  # a hash table of all that are known takes more


def test_freed_memory_goes_back_to_the_system():
    def held() -> int:
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])

    blocks = [np.ones(1 << 13) for _ in range(2000)]  # 125 MB in pieces too small to be mapped one by one
    last, full = blocks[-1], held()
    del blocks
    return_unused()
    assert held() < full - 100_000 and last.all()


@pytest.mark.parametrize("n", [1, 511, 512, 513, 3000])
@pytest.mark.parametrize("top", [1, 2, 50_257])
def test_wavelet_matrix_answers_like_the_plain_sequence(n, top):
    draw = np.random.default_rng(n + top)
    values = draw.integers(0, top, n).astype(np.uint32)
    matrix, at = WaveletMatrix.of(values), draw.integers(0, n, 40)
    assert (matrix.values() == values).all() and (matrix.access(at) == values[at]).all()
    for value in (0, int(values[0]), top, 1 << 20):
        assert (matrix.rank(value, np.arange(n + 1)) == np.concatenate([[0], np.cumsum(values == value)])).all()
        assert (matrix.select(value) == np.flatnonzero(values == value)).all()


def test_token_index_holds_all_documents_in_order(spark):
    rows = [(9, "the end", 1), (2, "the cat, the dog", 2), (2, "the cat, the dog", 2), (None, "the", 3), (5, None, 4), (4, "", 5), (7, "dog " * 500, 6)]
    docs, path = spark.createDataFrame(rows, "doc_id long, text string, start long"), store.new_workspace(spark, "test-index")
    token_index.write_token_index(docs, path, tokenizer_path("byte_bpe_50k.json"), shard_tokens=6, range_bytes=900)
    index = token_index.read_token_index(spark, path)
    assert index.count() > 2
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    start, the = 0, tokenizer.encode(" the").ids[0]
    expected, counts, places = [], Counter(), []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        if the in ids:
            counts[doc_id, start, the, ids.count(the)] += 1
        places += [(doc_id, start, the, k, ids[max(k - 1, 0) : k + 2]) for k, i in enumerate(ids) if i == the]
        start += len(ids)
    assert [tuple(r) for r in token_index.indexed_documents(index).orderBy("start").collect()] == [(*e[:3], bytearray(e[3])) for e in expected]
    assert Counter(tuple(r) for r in token_index.token_counts(index, [the, 3]).collect()) == counts
    assert sorted((tuple(r) for r in token_index.token_places(index, [the], around=1).collect()), key=str) == sorted(places, key=str)


def test_token_index_of_nothing(spark):
    path = store.new_workspace(spark, "test-index")
    token_index.write_token_index(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path("byte_bpe_50k.json"))
    assert token_index.indexed_documents(token_index.read_token_index(spark, path)).count() == 0


def plain_collocations(rows, min_count, top):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(" ".join(words[k : k + n]) for k in range(len(words) - n + 1))
    for lang, seen in counts.items():
        often = {phrase: a for phrase, a in seen.items() if a >= min_count and " " in phrase}
        ranked = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * b >= 50 * a for longer, b in often.items()):
                continue
            words = phrase.split(" ")
            parts = [(seen[" ".join(words[:k])], seen[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((10**6 * a * a // (p[0] * p[1]), k, p) for k, p in enumerate(parts))
            ranked.append((-score, -a, phrase.encode(), left, right))
        found += [(lang, k, p.decode(), -a, left, right, sizes[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_collocations_equal_plain_counts(spark):
    pick = random.Random(2)
    signs = ["a", "B", "b", "cc", "é", " ", " ", " ", "\t", ".", "\n", "\r"]
    rows = [(pick.choice(["en", None, "und", ""]), "".join(pick.choices(signs, k=pick.randrange(60)))) for _ in range(200)]
    rows += [("en", None), ("fr", ""), ("en", "z " * 3000), *[("en", "one and the same copy")] * 50]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for top in (2000, 5):
        assert sorted(tuple(r) for r in phrases.collocations(docs, min_count=3, top=top).collect()) == plain_collocations(rows, 3, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_counting_phrases_takes_little_memory_for_each_word():
    n = 50_000  # made-up chunks of eight words, of which the last two only end phrases
    words = np.random.default_rng(3).integers(0, 5000, (n, 8)).astype(str).tolist()
    chunks = pa.table({"lang": ["en"] * n, "words": [" ".join(w) for w in words], "own": [6] * n, "times": [2] * n})
    tracemalloc.start()
    counted = phrases._count_phrases(chunks, [])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(counted["phrase"].to_pylist(), counted["f"].to_pylist())) == {w: 2 * f for w, f in Counter(w for row in words for w in row[:6]).items()}
    assert peak < 50 * 8 * n


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_001, 9_000_000_000_000_007, 3_000_000_019
    counts = [("en", "x y", a, 2), ("en", "x", left, 1), ("en", "y", right, 1)]
    row = phrases.score_phrases(spark.createDataFrame(counts, "lang string, phrase string, f long, words int")).first()
    assert row.score == 10**6 * a * a // (left * right)


def plain_codes(rows, entries=256, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([k[1] for k in kept], np.int64)
    parts = np.split(vectors, 4, axis=1)
    books = [part[:entries].copy() for part in parts]

    def nearest(k):
        distances = ((parts[k][:, None] - books[k][None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        for k in range(4):
            entry = nearest(k)[0]
            books[k] = np.array([parts[k][entry == e].sum(axis=0) // (entry == e).sum() if (entry == e).any() else books[k][e] for e in range(len(books[k]))])
    found = [nearest(k) for k in range(4)]
    errors, by_label = sum(f[1] for f in found), Counter()
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    return sorted((k[0], "".join(f"{int(f[0][n]):02x}" for f in found), int(errors[n]), by_label[k[2]], digest) for n, k in enumerate(kept))


def test_vector_codes_equal_plain_ones(spark):
    draw = random.Random(4)
    rows = [(n, [draw.choice([-0.5, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(8)], draw.choice([1, 2, None])) for n in range(400)]
    rows += [(1000 + n, [0.5] * 8, 7) for n in range(300)]  # one vector with most of the rows
    rows += [(2000, None, 1), (2001, [None] + [0.0] * 7, 1), (2002, [math.nan] + [0.0] * 7, 1), (2003, [math.inf] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in vector_codes.compress_vectors(table).collect()) == plain_codes(rows)
    assert vector_codes.compress_vectors(table.where("vec_id >= 2000")).count() == 0


def test_trie_walks_on_between_calls():
    draw = np.random.default_rng(1)
    parts = np.unique(draw.integers(-3, 3, (900, 4)), axis=0)
    book = draw.integers(-3, 3, (20, 4))
    trie = vector_codes.PartTrie(book)
    found = [trie.nearest(some) for some in np.array_split(parts, 7)]
    distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (np.concatenate([f[0] for f in found]) == distances.argmin(axis=1)).all()
    assert (np.concatenate([f[1] for f in found]) == distances.min(axis=1)).all()
