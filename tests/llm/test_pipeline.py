"""Stages of the corpus pipeline on small made-up tables, with columns in another order and names that clash."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")
mixing = pytest.importorskip("orderlens.llm.mixing")
SCHEMA = "n_words string, text string, source string, doc_id long, lang string, n_chars long"


def table(spark, texts):
    rows = [(f"w{k}", text, "ab"[k % 2] if k % 5 else None, doc_id, "en", len(text or "")) for k, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_keep_the_first_and_rows_without_an_id(spark):
    text, other = " ".join(prose(1, 100)), " ".join(prose(2, 100))
    docs = table(spark, [(3, text), (1, text + " more"), (7, other), (7, other), (None, text), (8, None), (9, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, text + " more"), (7, other), (None, text), (8, None), (9, "")])


def test_repeated_passages_go_and_other_columns_stay(spark):
    passage, tail = " ".join(prose(3, 60)), " ".join(prose(4, 20))
    docs = table(spark, [(1, passage), (2, f"{passage} {tail}"), (3, passage), (4, None)])
    left = corpus_pipeline.drop_repeats(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_words, r.n_chars) for r in left.collect()} == {(1, passage, "w0", len(passage)), (2, tail, "w1", len(tail)), (4, None, "w3", 0)}


def test_a_filter_on_what_is_left_cuts_each_text_once(spark):
    docs = table(spark, [(1, " ".join(prose(3, 60))), (2, " ".join(prose(3, 60)))])
    left = corpus_pipeline.drop_repeats(spark, docs, "")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_the_mix_takes_its_amounts_without_python_processes(spark):
    sized = mixing.sized_documents(table(spark, [(k, " ".join(prose(k, 20))) for k in range(6)]), F.array("source"))
    mixed = mixing.mix_documents(sized, {"a": 30, None: 10})
    assert "ExistingRDD" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_whole_pipeline_and_an_empty_one(spark, tmp_path):
    texts = [(k, " ".join(prose(k + 10, 80))) for k in range(60)]
    for name, docs in (("some", table(spark, texts + [(100, texts[0][1]), (None, "no id here")])), ("none", table(spark, texts).limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(k, int(k % 2)) for k in range(0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    held = Counter(r.doc_id for r in rows)
    assert 100 not in held and set(held) - {None} <= set(range(60)) and max(held.values()) <= 2
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in rows)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
