"""Components of similar shingle sets against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest

from stellate.llm.jaccard_join import similar_documents
from tests.llm.corpus_rows import ODD_TEXTS, documents


def shingles(text: str | None, n: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def compare_all(texts: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = [shingles(t, n) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if g == h and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=str)


def edited_copies() -> list[tuple]:
    """Texts around a few originals, at every distance about the threshold, and a passage that many share."""
    draw = random.Random(5)
    passage = [f"shared{i}" for i in range(40)]
    texts = []
    for i in range(160):
        words = [f"own{i % 4}-{k}" for k in range(60 + 20 * (i % 4))]
        if i % 5 == 0:
            words = passage + [f"new{i}-{k}" for k in range(i)]
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(400)}"
        texts.append((i, " ".join(words)))
    return texts


@pytest.mark.parametrize("group_shingles", [1_000_000, 500])
def test_components_match_comparing_every_pair(spark, group_shingles):
    texts = edited_copies() + [(1000 + (i or 0) if i else i, t) for i, t in ODD_TEXTS]
    found = similar_documents(documents(spark, texts), group_shingles=group_shingles)
    assert sorted(map(tuple, found.collect()), key=str) == compare_all(texts, 3, 90)


def test_other_thresholds_and_shingle_lengths(spark):
    texts = edited_copies()[:80]
    found = similar_documents(documents(spark, texts), n_words=2, percent=70)
    assert sorted(map(tuple, found.collect()), key=str) == compare_all(texts, 2, 70)


def test_nine_of_ten_shingles_is_just_enough(spark):
    ten = "a b c d e f g h i j k l"
    texts = [(1, ten), (2, ten[:-2]), (3, "1 2 3 4 5 6 7 8 9 10 11"), (4, "1 2 3 4 5 6 7 8 9 10")]
    rows = {r.doc_id: r.component_id for r in similar_documents(documents(spark, texts)).collect()}
    assert rows == {1: 1, 2: 1, 3: 3, 4: 4}  # 9 of 10 and 8 of 9


def test_an_empty_table_stays_empty(spark):
    assert similar_documents(documents(spark, [])).count() == 0
