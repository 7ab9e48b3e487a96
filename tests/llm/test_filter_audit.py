"""Removal counts over all filter orders against a document-by-document version."""

from __future__ import annotations

import re
from itertools import permutations

from stellate.llm import filter_audit
from tests.llm.corpus_rows import ODD_TEXTS, documents

LABELS = "doc_id long, quality int, toxic int"
PROSE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    *((i, t, "en" if i and i % 2 else None) for i, t in ODD_TEXTS),
    (10, PROSE, "en"),
    (11, PROSE, "de"),
    (12, PROSE + " #1", "de"),
    (13, PROSE.upper(), "de"),
    (14, "Ä ß" * 70, "de"),
    (15, "word word " * 60, ""),
    (16, PROSE + " #1", "en"),
]
MARKS = [(10, 1, 0), (11, 1, 1), (12, None, 1), (13, 1, None), (13, 1, None), (99, 1, 1), (16, 1, 0)]


def failed(text: str, is_copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": is_copy,
    }
    return {name for name, fails in checks.items() if fails}


def expected(texts: list[tuple], marks: list[tuple]) -> set[tuple]:
    ids: dict[str, list[int]] = {}
    for i, text, _ in texts:
        ids.setdefault(text or "", []).extend([] if i is None else [i])
    quality, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    rows = set()
    for part in {lang or "" for _, _, lang in texts}:
        docs = [
            (failed(t or "", i is not None and i > min(ids[t or ""])), i in quality, i in toxic)
            for i, t, lang in texts
            if (lang or "") == part
        ]
        removals = {}
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removals[order, step] = (len(left), gone)
        shapley = {f: sum(len(gone) for (o, s), (_, gone) in removals.items() if o[s - 1] == f) for f in "ABCDE"}
        for (order, step), (kept, gone) in removals.items():
            name = order[step - 1]
            fails = sum(name in d[0] for d in docs)
            alone = sum(d[0] == {name} for d in docs)
            lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
            rows.add((part, order, step, kept, len(gone), fails - len(gone), alone, *lost, shapley[name]))
    return rows


def test_every_order_and_step_matches_filtering_one_by_one(spark):
    labels = spark.createDataFrame(MARKS, LABELS)
    masks = filter_audit.failure_masks(documents(spark, TEXTS), labels)
    found = [tuple(r) for r in filter_audit.audit_filters(masks).collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == expected(TEXTS, MARKS)


def test_an_empty_table_has_no_parts(spark):
    masks = filter_audit.failure_masks(documents(spark, []), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(masks).count() == 0
