"""Benchmark passages: the index and the spans against plain searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, documents

from stellate.llm import decontaminate
from stellate.llm.fm_index import FMIndex, suffix_array

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("text", [[1], [1, 1, 1, 1, 1], [2, 0, 1, 2, 0, 1, 2, 3, 0], None])
def test_index_finds_all_occurrences(text):
    rng = random.Random(1)
    text = np.array(text or [rng.randrange(6) for _ in range(700)])
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    index = FMIndex(text, 6)
    phrases = [[rng.randrange(6) for _ in range(rng.randint(1, 4))] for _ in range(60)]
    table = np.zeros((60, 4), np.int64)
    for row, phrase in enumerate(phrases):
        table[row, : len(phrase)] = phrase
    lo, hi = index.ranges(table, np.array([len(p) for p in phrases]))
    for phrase, a, b in zip(phrases, lo.tolist(), hi.tolist()):
        places = [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(a, max(a, b))).tolist()) == places


def brute(text, items, window):
    """Word count, hit words and items by trying every phrase at every place."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for phrase in [w[i : i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
            for i in range(len(doc) - len(phrase) + 1):
                if doc[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found.add(str(item))
    return len(doc), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])  # the second searches in several passes
def test_passages_match_brute_force(spark, block_bytes):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choices(["a", "B", "c1", "dé", "e."], k=n))
    items = [(1, "A b! c1 dé"), (2, "b"), (10, "c1 a a b dé e a"), (3, None), (4, "!!"), (5, "A b c1 dé")][: 6 if block_bytes > 40 else 5]
    items = [i for i in items if i[0] != 2] + [(12, draw(6)), (11, draw(5))]
    texts = [(i, draw(rng.randint(0, 60))) for i in range(60)] + [(90, None), (91, " ?! ")]
    texts += texts[:5] + texts[-2:]  # repeated rows
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(documents(spark, texts), benchmark, window=4, block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, _ in texts)
    by_id = dict(texts)
    for r in found:
        n, hit, ids = brute(by_id[r["doc_id"]], items, 4)
        spans = [(s["first"], s["last"]) for s in r["spans"]]
        assert (r["n_words"], {i for a, b in spans for i in range(a, b)}, r["items"]) == (n, hit, ids)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_cut_texts_hold_no_phrase_and_clean_ones_stay(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    texts = [
        (10, "Before it. Alpha, beta gamma - delta! After it."),
        (11, "alpha beta alpha beta gamma delta gamma delta"),  # the cut joins a new phrase
        (12, "alpha beta gamma delta"),
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts)
    kept = decontaminate.remove_passages(docs, benchmark, window=4)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert dict(rows)[10] == "Before it.\n! After it."
    assert not {11, 12} & {i for i, _ in rows}
    assert sorted((r for r in rows if r[0] != 10), key=str) == sorted(ODD_TEXTS, key=str)


def test_a_benchmark_of_many_blocks_cuts_like_one_of_a_single_block(spark):
    rng = random.Random(9)
    draw = lambda n: " ".join(rng.choices("abcde", k=n))
    items = [(1, "alpha beta gamma delta"), (2, "gamma delta epsilon zeta"), (3, "delta epsilon zeta eta")]
    items += [(i, draw(4)) for i in range(10, 50)]
    texts = [(100, "before alpha beta gamma delta epsilon zeta eta after"), (101, "alpha beta gamma delta")]
    texts += [(i, draw(rng.randint(0, 60))) for i in range(200, 240)] * 2 + ODD_TEXTS
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    whole, blocks = (decontaminate.remove_passages(docs, benchmark, 4, size) for size in (1 << 20, 100))
    assert blocks.columns == docs.columns
    rows = sorted(map(tuple, blocks.collect()), key=str)
    assert rows == sorted(map(tuple, whole.collect()), key=str)
    assert {r[0]: r[1] for r in rows}[100] == "before\nafter" and 101 not in {r[0] for r in rows}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(documents(spark, []), benchmark).collect() == []
    rows = decontaminate.find_passages(documents(spark, ODD_TEXTS), benchmark).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r["spans"] or r["items"] for r in rows)


def test_texts_that_share_an_id_keep_their_own_results(spark):
    benchmark = spark.createDataFrame([(i, f"alpha beta {w}") for i, w in enumerate("abcdef")], "item_id long, text string")
    texts = [(1, "alpha beta a x"), (1, "x alpha beta f"), (1, "no leak at all"), (None, "alpha beta c alpha beta d")]
    found = decontaminate.find_passages(documents(spark, texts), benchmark, window=3, block_bytes=12).collect()
    results = sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]], r["items"]) for r in found)
    assert results == [(0, [(0, 6)], ["2", "3"]), (1, [], []), (1, [(0, 3)], ["0"]), (1, [(1, 4)], ["5"])]
