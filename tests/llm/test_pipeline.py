"""The corpus pipeline: every stage's decision takes effect on all that came before."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from stellate.llm import decontaminate, jobs


def test_stages_keep_clean_documents_and_columns(spark, sf01):
    docs = jobs.read(spark, sf01, "documents")
    total = before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf01)
        assert sorted(after.columns) == sorted(docs.columns), name
        docs = after.select(docs.columns).cache()
        kept = docs.count()
        assert 0.5 * total < kept <= before, name
        before = kept
    assert docs.where(F.length("text") != F.col("n_chars")).isEmpty()
    assert docs.select("text").distinct().count() == before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == before


def test_exact_copies_stage_keeps_one_of_each_text(spark):
    docs = spark.createDataFrame([(3, "a b"), (1, "a  b"), (2, "c"), (4, "")], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()} == {1, 2, 4}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_row_by_row(spark, stage):
    rows = [
        (1, "red green blue"),
        (1, "red green blue"),  # a repeated row
        (2, "red green blue"),
        (2, "a text that no other row has"),  # shares its id with a copy
        (None, "red green blue"),
        (None, "only rows without an id say this"),
        (None, "only rows without an id say this"),
        (3, None),
        (None, None),
    ]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    expected = [rows[0], rows[3], rows[5], rows[7]]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


CLASHING = "doc_id long, text string, n_chars int, `key` int, `row` string, place int, `round` int, dropped boolean, `a.b` string"


def clashing_documents(spark, texts):
    """Documents whose further columns are named like those that stages add for themselves."""
    return spark.createDataFrame([(i, t, 0, 1, "r", 2, 3, True, "x") for i, t in texts], CLASHING)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_columns_of_any_name_stay(spark, stage):
    docs = clashing_documents(spark, [(1, "red green"), (2, "red green"), (3, None)])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.key, r.row, r["a.b"]) for r in kept.collect()) == [(1, 1, "r", "x"), (3, 1, "r", "x")]


def test_columns_of_any_name_pass_a_benchmark_of_several_blocks(spark):
    phrase = " ".join(f"word{i}" for i in range(12))
    docs = clashing_documents(spark, [(1, f"before {phrase} after"), (2, None), (3, "clean")])
    items = spark.createDataFrame([("x", phrase), ("y", phrase.upper() + " more")], "item_id string, text string")
    clean = decontaminate.remove_passages(docs, items, block_bytes=20)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.row) for r in clean.collect()) == [(1, "before\nafter", "r"), (2, None, "r"), (3, "clean", "r")]


def test_whole_run_with_null_texts_and_with_empty_tables(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = jobs.read(spark, sf001, name)
        table.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
        if name == "documents":
            nulls = table.limit(3).withColumn("text", F.lit(None).cast("string"))
            table = table.unionByName(nulls.withColumn("doc_id", -F.col("doc_id") - 1))
        table.write.parquet(f"{tmp_path}/full/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/full")
    documents = jobs.read(spark, sf001, "documents").count()
    assert 0.5 * documents < pieces.select("doc_id").distinct().count() < documents
