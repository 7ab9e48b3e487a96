"""Classifiers: accuracy on documents they never learned from, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, documents
from pyspark.sql import functions as F

from stellate.llm import jobs, language, quality, toxicity


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    """Chance that a row of label 1 scores above one of label 0, ties counting half."""
    ones, zeros = scores[labels == 1], np.sort(scores[labels == 0])
    below = (np.searchsorted(zeros, ones, "left") + np.searchsorted(zeros, ones, "right")) / 2
    return float(below.mean() / len(zeros))


def held_out_scores(spark, found, corpus, label):
    labels = jobs.read(spark, corpus, "labels").where(F.col(label).isNotNull())
    rows = found.where("held_out").join(labels, "doc_id").select(label, "score", "predicted").toPandas()
    return rows[label].to_numpy(), rows["score"].to_numpy(), rows["predicted"].to_numpy()


def test_languages_of_unseen_documents(spark, corpus):
    docs = jobs.read(spark, corpus, "documents").where("lang is not null").select("doc_id", "lang")
    found = jobs.document_languages(spark, corpus).where("held_out").join(docs, "doc_id")
    share, least = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert share > 0.99 and least > 0.25


def test_quality_of_unseen_documents(spark, corpus):
    labels, scores, predicted = held_out_scores(spark, jobs.document_quality(spark, corpus), corpus, "quality")
    assert area_under_curve(labels, scores) > 0.97
    assert (predicted[labels == 1] == 1).mean() > 0.98


def test_toxicity_of_unseen_documents(spark, corpus):
    labels, scores, predicted = held_out_scores(spark, jobs.document_toxicity(spark, corpus), corpus, "toxic")
    assert area_under_curve(labels, scores) > 0.95
    assert (predicted[labels == 0] == 0).mean() > 0.98


def test_every_word_counts_in_full_in_every_language(spark):
    learned = documents(spark, [(1, "sol sol sol mar", "aa"), (2, "mar mar sol", "bb")])
    model = language.fit(learned, F.lit(True))
    shares = {word: np.exp(model.scores[row]).tolist() for word, row in model.words.items()}
    assert shares == {b"sol": pytest.approx([3.1 / 4.2, 1.1 / 3.2]), b"mar": pytest.approx([1.1 / 4.2, 2.1 / 3.2])}


def test_languages_of_odd_rows(spark):
    learned = documents(spark, [(i, "the cat and the dog", "en") for i in range(5)] + [(i + 9, "der hund und die katze", "de") for i in range(5)] + [(30, None, "en"), (31, "x", None)])
    model = language.fit(learned, F.lit(True))
    rows = language.identify(documents(spark, [*ODD_TEXTS, (8, "hunde katzen"), (9, "THE dogs")]), model).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert found[8][0] == "de" and found[9][0] == "en"
    assert found[2] == found[3] == found[4] == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_scoring_without_any_label(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    score = quality.quality_score(quality.fit(docs, labels, F.lit(True)))
    assert {r[0] for r in docs.select(score("text")).collect()} == {0.5}
    toxic = toxicity.score_toxicity(docs, toxicity.fit(docs, labels, F.lit(True))).collect()
    assert len(toxic) == len(ODD_TEXTS) and {r["score"] for r in toxic} == {0.5}


def test_scores_of_odd_rows(spark):
    good = "The cat sat on the mat, and it was content there for hours."
    texts = [(i, f"{good} {i}" if i % 2 else f"BUY!! NOW!! {i} idiot " * 9) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(200)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts + ODD_TEXTS)
    score = quality.quality_score(quality.fit(docs, labels, F.lit(True)))
    rows = docs.select(F.col("doc_id"), "text", score("text").alias("found")).collect()
    assert all(0 <= r["found"] <= 1 for r in rows)
    assert np.mean([(r["found"] >= 0.5) == bool(i % 2) for r, (i, _) in zip(rows, texts)]) > 0.97
    toxic = toxicity.score_toxicity(docs, toxicity.fit(docs, labels, F.lit(True)))
    assert toxic.count() == len(rows) and toxic.where("score between 0 and 1").count() == len(rows)


def test_no_learned_word_is_dropped(spark):
    long = " ".join(f"{a}{b}{c}x" for a in "bcdfghjklm" for b in "aeiou" for c in "npqrstvwxz" * 140)
    words = [w + s for w in set(long.split()) for s in ("", *(a + b for a in "aeiou" for b in "bcdfghjklmnpqrstvwxz"))]
    model = language.fit(documents(spark, [(1, " ".join(words), "aa"), (2, "mar", "bb")]), F.lit(True))
    assert len(model.words) == len(set(words)) + 1 > 50_000
