"""The training-text operators against brute force, exact round trips and held-out labels.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import fingerprints, mixing, neighbours, packing, sharding, sketch
from orderlens.llm.likelihood import _distinct, _packed, _vocabulary, _word_blocks, score_likelihood
from orderlens.llm.near_duplicates import jaccard_components
from orderlens.llm.quality import quality_scorer
from orderlens.llm.repeated_passages import drop_repeated_passages
from orderlens.llm.toxicity import toxicity_scorer
from orderlens.llm.words import count_words
from orderlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, n_words string"  # two names clash with results


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(["ka", "lo", "mi", "ra", "tu", "né"], k=draw.randint(1, 4))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts: null, empty, blank, short, very long."""
    base, passage = prose(1, 300), prose(2, 60)
    found: dict[int, str | None] = {1: " ".join(base), 2: " ".join(base).upper(), 3: None, 4: "", 5: " \t\n", 6: "one two", 7: "One  two"}
    for k in range(8, 20):  # a chain of edits
        base = [*base[:k * 9], "edit", *base[k * 9 + 1 :]]
        found[k] = " ".join(base)
    for k in range(20, 30):
        found[k] = " ".join(prose(k, 40) + passage + prose(k + 50, 15))
    return found | {30: " ".join(prose(3, 30_000)), 31: "x" * 50_000, 32: " ".join(passage[:50]), 33: " ".join(passage[5:54])}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "c", "w") for i, t in texts().items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, nothing):
    sets = {}
    for i, text in texts().items():
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and both * 100 >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = jaccard_components(docs.union(docs.where("doc_id = 9"))).collect()
    assert len(rows) == len(sets) + 1
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in rows)
    assert jaccard_components(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 70), (70, 70)], "u long, v long")
    assert {r.node: r.component for r in connected_components(edges).collect()} | {1: 1, 70: 70} == {i: 1 for i in range(1, 41)} | {90: 70, 70: 70}


def test_repeated_passages_equal_brute_force(docs, nothing):
    seen, expected = {}, {}
    for i, text in sorted(texts().items()):
        words = (text or "").encode().split()
        covered = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                covered |= set(range(at, at + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    rows = drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert all(r.text == texts()[r.doc_id] for r in rows if not r.n_removed)
    assert drop_repeated_passages(nothing).count() == 0


def test_fingerprints_share_long_runs(docs):
    marks = docs.select("doc_id", fingerprints.winnow(F.col("text")).alias("m")).select("doc_id", "m", fingerprints.mark_hashes(F.col("m")).alias("h"))
    found = {r.doc_id: r for r in marks.collect()}
    assert found[3].m == found[4].m == found[5].m == [] and len(found[6].m) == 1
    for a, b in itertools.combinations(range(20, 30), 2):  # they share a passage of 60 words
        assert set(found[a].h) & set(found[b].h)
    positions = [(1 << 31) - 1 - (m & 0xFFFFFFFF) for m in found[1].m]
    assert positions == sorted(positions) and max(np.diff(positions)) <= fingerprints.WINDOW


def test_mixing_reaches_its_quotas(docs, nothing):
    sized = mixing.sized_documents(docs, F.when(F.col("doc_id") < 20, F.array(F.lit("a"))).when(F.col("doc_id") < 31, F.array(F.lit("a"), F.lit("b"))))
    quotas = {"a": 4_000, "b": 20_000}
    first, again = (sorted(map(tuple, mixing.mix_documents(sized, quotas).select("doc_id", "size", "taken").collect())) for _ in range(2))
    assert first == again and sum(taken for _, _, taken in first) == 24_000
    assert all(0 <= taken <= 2 * size for _, size, taken in first)
    assert mixing.mix_documents(mixing.sized_documents(nothing, F.array("n_words")), {}).count() == 0
    assert mixing.capped_shares({"x": 10, "y": 100}, {"x": 3, "y": 1}, 110) == {"x": 20.0, "y": 90.0}


def test_packing_is_gapless_and_tight(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect()
    for i, pieces in itertools.groupby(rows, key=lambda r: r.doc_id):
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(texts()[i] or "", add_special_tokens=False).ids + [1]
    lengths = np.random.default_rng(1).integers(1, 4_000, 3_000)
    of, offset = packing.pack(lengths)
    assert len(set(of)) <= -(-lengths.sum() // packing.CAPACITY) * 1.02 + 1
    for k in set(of):
        order = np.argsort(offset[of == k])
        held = lengths[of == k][order]
        assert held.sum() <= packing.CAPACITY and (np.cumsum(held) - held == offset[of == k][order]).all()


def test_packed_sequences_hold_the_tokens(spark, docs):
    import corpus_pipeline
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    few = docs.where("doc_id between 3 and 25")
    rows = corpus_pipeline.pack_sequences(spark, few.union(few.where("doc_id > 20")).union(few.where("doc_id > 22").withColumn("doc_id", F.lit(None).cast("long"))), "").collect()
    sequences = [np.frombuffer(b"".join(r.ids for r in sorted(held, key=lambda r: r.offset)), "<u4").tolist()
                 for _, held in itertools.groupby(sorted(rows, key=lambda r: r.sequence_id), key=lambda r: r.sequence_id)]
    assert all(len(s) <= packing.CAPACITY for s in sequences)
    packed = sorted(" ".join(map(str, s)) for sequence in sequences for s in np.split(sequence, np.flatnonzero(np.array(sequence) == 1) + 1) if len(s))
    given = [texts()[i] or "" for i in [*range(3, 26), *range(21, 26), *range(23, 26)]]
    assert packed == sorted(" ".join(map(str, [*tokenizer.encode(t, add_special_tokens=False).ids, 1])) for t in given)


def test_shards_are_exact_and_repeatable(docs, nothing):
    first, again = (sorted(map(tuple, sharding.shuffle_into_shards(docs.select("doc_id", "text"), 4, part_rows=7).select("doc_id", "shard", "slot").collect())) for _ in range(2))
    sizes = [sorted(slot for _, shard, slot in first if shard == k) for k in range(4)]
    assert first == again and max(map(len, sizes)) - min(map(len, sizes)) <= 1 and all(s == list(range(len(s))) for s in sizes)
    assert sharding.shuffle_into_shards(nothing).count() == 0
    matrix = np.array(sharding.communication_matrix([50, 0, 31], [27, 27, 27], 1))
    assert matrix.sum(axis=0).tolist() == [27, 27, 27] and matrix.sum(axis=1).tolist() == [50, 0, 31]


def test_neighbours_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = np.concatenate([draw.standard_normal((900, 16)), np.tile(draw.standard_normal(16), (300, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5_000, None), (5_001, [0.0] * 16), (5_002, [float("nan")] * 16), (5_003, [None] * 16), (None, [1.0] * 16)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, block_rows=400).collect()
    hits = 0
    for q in range(0, 1_200, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1_200), distance))[:10].tolist()
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 10 and (q < 900 or mine == best)
        hits += len(set(mine) & set(best))
    assert hits >= 0.9 * 240 and len(found) == 240


def labelled(spark, bad: str, times: int):
    rows = [(i, " ".join(prose(i, 40) + [bad + random.Random(i).choice(["ka", "lo", "mi"])] * (times * (i % 3 == 0)) + prose(-i, 40)), int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.mark.parametrize("scorer,name,bad,times", [(toxicity_scorer, "toxic", "grumble", 2), (quality_scorer, "quality", "fine##", 8)])
def test_classifiers_on_held_out_documents(spark, docs, nothing, scorer, name, bad, times):
    table = labelled(spark, bad, times)
    labels = table.withColumnRenamed("label", name)
    score = scorer(table, labels.where("doc_id < 400"))
    rows = table.where("doc_id >= 400").select("label", score("text").alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.label for r in rows]) > 0.9
    assert all(0 <= r.s <= 1 for r in docs.select(score("text").alias("s")).collect())
    assert scorer(docs, labels.where("false"))("text") is not None and nothing.select(score("text")).count() == 0


def test_pipeline_drops_what_counts_as_toxic(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "toxicity_scorer", lambda docs, labels: lambda text: F.col(text).cast("double"))
    scores = spark.createDataFrame([(1, "0.29"), (2, "0.3"), (3, "0.45"), (4, "0.9")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, scores, str(tmp_path)).collect()] == [1]


def test_likelihood_prefers_the_corpus_order(spark, docs):
    rows = [(i, " ".join(["the", "red", "fox", "ran", "home"] * 20)) for i in range(50)]
    shuffled = rows[0][1].split()
    random.Random(1).shuffle(shuffled)
    table = spark.createDataFrame([*rows, (99, " ".join(shuffled)), (100, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_likelihood(table).collect()}
    assert found[0].log_likelihood > found[99].log_likelihood and found[100].mean_log_likelihood is None and found[100].n_words == 0


def test_likelihood_sorts_hashes_to_tell_them_apart():
    hashes = np.random.default_rng(3).integers(0, 1 << 20, 5_000).astype(np.uint64) << np.uint64(16)
    assert _distinct(hashes).tolist() == sorted(set(hashes.tolist())) and len(_distinct(hashes[:0])) == 0


def test_likelihood_knows_which_word_follows(spark):
    first, second = ([f"{stem}{k}{end}" for k in range(60)] for stem, end in (("a", "xx"), ("b", "yy")))
    draw, frequent = random.Random(1), " ".join(f"often{k}" for k in range(25)) + " "
    rows = [(i, 3 * frequent + " ".join(f"{first[k]} {second[k]}" for k in draw.choices(range(60), k=50))) for i in range(60)]
    swapped = " ".join(w if w[0] != "b" else second[(int(w[1:-2]) + 1) % 60] for w in rows[0][1].split())  # same endings
    found = {r.doc_id: r.mean_log_likelihood for r in score_likelihood(spark.createDataFrame([*rows, (99, swapped)], "doc_id long, text string")).collect()}
    assert len(found) == 61 and found[0] > found[99] + 1


def test_filter_before_a_join_needs_no_python(spark):
    """A task that also runs a Python function would otherwise hold two Python processes."""
    rows = spark.range(-5, 5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).alias("u"))
    wanted = rows.where("doc_id % 50 = 0")
    kept = sketch.maybe_among(rows, wanted, ["doc_id", "u"])
    assert "Python" not in kept._jdf.queryExecution().executedPlan().toString()
    found = {row.doc_id for row in kept.collect()}
    assert {row.doc_id for row in wanted.collect()} <= found and len(found) < 600


def test_blocks_number_frequent_words_first(spark):
    text = " ".join(["rare", *["often"] * 9, *["some"] * 4])
    blocks = _word_blocks(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    assert bytes(blocks.first()["tokens"]) == _packed(np.array([2, *[0] * 9, *[1] * 4], np.uint32))
    own, distinct, places = _vocabulary(blocks)
    assert len(own) == 3 and distinct.sum() == 3 and places[1:4].tolist() == [9, 4, 1]


def test_word_counts():
    column = pa.array(["a b", None, "", " c\x0bd e ", "f"])
    assert count_words(column).to_pylist() == [2, 0, 0, 2, 1] and count_words(column.slice(3)).to_pylist() == [2, 1]
