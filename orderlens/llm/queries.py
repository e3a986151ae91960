"""Named queries over a folder of training-text tables.

Each function takes a SparkSession and the folder that holds the Parquet tables
(``documents``, ``labels``, ``embeddings``) and returns a DataFrame.  Most write
intermediate tables to the session's shared folder when called.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, packing
from orderlens.llm.likelihood import score_likelihood
from orderlens.llm.near_duplicates import jaccard_components
from orderlens.llm.neighbours import nearest_vectors
from orderlens.llm.phrases import collocations
from orderlens.llm.quality import quality_scorer
from orderlens.llm.repeated_passages import drop_repeated_passages
from orderlens.llm.sharding import shuffle_into_shards
from orderlens.llm.token_index import indexed_documents, read_token_index, write_token_index
from orderlens.llm.toxicity import toxicity_scorer
from orderlens.llm.vector_codes import compress_vectors
from orderlens.plans import store

POSITIVE_FROM = 0.3  # scores from here on count as label 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by word shingles: five words, at least 80% in common."""
    return jaccard_components(_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because a passage of 50 words stands in an earlier one."""
    return drop_repeated_passages(_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document so that sources, weighted 3, 1, 2 in turn, make up 150% of all words."""
    sized = mixing.sized_documents(_table(spark, data_dir, "documents"), F.array("source"))
    sizes = mixing.source_sizes(sized)
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    targets = mixing.capped_shares(sizes, weights, 1.5 * sum(sizes.values()))
    by_source = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sources], "members array<string>, source_size long, target double")
    return mixing.mix_documents(sized, targets).join(F.broadcast(by_source), "members").select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces packed into sequences of at most 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), path)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(store.staged(pieces, "packing"))


def _held_out(folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds) == fold


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= POSITIVE_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four labelled folds."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(4, 2)
    return _scored(docs, held_out, toxicity_scorer(docs, _table(spark, data_dir, "labels").where(~held_out))("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five labelled folds."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(5, 0)
    return _scored(docs, held_out, quality_scorer(docs, _table(spark, data_dir, "labels").where(~held_out))("text"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shuffled into 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's words follow from those around them, by the corpus's own statistics."""
    return score_likelihood(_table(spark, data_dir, "documents"))


def indexed_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to index files; where each document stands in them, read back from the files."""
    path = store.new_workspace(spark, "token-index")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_index(_table(spark, data_dir, "documents"), path, tokenizer)
    documents = indexed_documents(read_token_index(spark, path))
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of four codebook entries, with their errors."""
    return compress_vectors(_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two and three words in each language."""
    return collocations(_table(spark, data_dir, "documents"))
