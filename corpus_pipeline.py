"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), works on
all that the step before kept and returns documents with the same columns; the
last one returns the packed pieces with their token ids.  ``run`` writes every
step's result to the session's shared folder before the next one reads it, and
removes it afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, packing
from orderlens.llm.batches import keep_batches_small
from orderlens.llm.near_duplicates import jaccard_components
from orderlens.llm.queries import POSITIVE_FROM
from orderlens.llm.repeated_passages import drop_repeated_passages
from orderlens.llm.toxicity import toxicity_scorer
from orderlens.plans import store

MIX_SHARE = 1.5  # words of the mix over the words given
SOURCE_WEIGHTS = (3, 1, 2)  # repeated over the sources in order of their names


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below ``POSITIVE_FROM``; texts without words stay."""
    keep_batches_small(spark)
    score = toxicity_scorer(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(score("text") < POSITIVE_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id.

    Rows that repeat a doc_id are one document; rows without a doc_id stay.
    """
    keep_batches_small(spark)
    groups = jaccard_components(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one has; those with nothing else go."""
    keep_batches_small(spark)
    own = {name: f"_own_{name}" for name in ("n_words", "n_removed", "kept_sha256") if name in docs.columns}  # names that the result uses too
    left = drop_repeated_passages(docs.withColumnsRenamed(own)).where("n_words = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).drop(*own)
    return left.withColumnsRenamed({held: name for name, held in own.items()}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, at most twice; those it does not take go."""
    keep_batches_small(spark)
    sized = mixing.sized_documents(docs, F.array("source"))
    sizes = mixing.source_sizes(sized)
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[k % len(SOURCE_WEIGHTS)] for k, s in enumerate(sources)}
    mixed = mixing.mix_documents(sized, mixing.capped_shares(sizes, weights, MIX_SHARE * sum(sizes.values())))
    uses = mixed.where("size > 0").groupBy(F.col("doc_id").alias("_of")).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_uses"))
    taken = docs.join(uses.where("_uses > 0"), docs["doc_id"].eqNullSafe(F.col("_of")))
    return taken.withColumn("_use", F.explode(F.sequence(F.lit(1), "_uses"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids, and their places in sequences of at most 4096 tokens."""
    keep_batches_small(spark)
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Documents may occur twice or lack a doc_id, so each piece gets a key of its own.
    pieces = store.staged(pieces.withColumn("_key", F.monotonically_increasing_id()), "packing")
    places = store.staged(packing.pack_pieces(pieces.select("_key", "doc_id", "piece", "length")).select("_key", "sequence_id", "offset"), "packing")
    return pieces.join(places, "_key").drop("_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch, before = store.Scratch("corpus-pipeline"), []
    for _, stage in STAGES:
        docs = scratch.staged(stage(spark, docs, sf_dir))
        scratch.drop(*before)
        before = [docs]
    return docs
