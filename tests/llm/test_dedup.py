"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from corpus_rows import ODD_TEXTS, documents
from pyspark.sql import functions as F

from stellate.llm import exact_dedup, simhash
from stellate.llm.components import component_roots


def grouped(docs, **options):
    return exact_dedup.group_duplicates(docs, **options).collect()


@pytest.mark.parametrize("fingerprint", ["xxhash64", "octet_length"])
def test_equal_texts_share_an_identity_even_if_fingerprints_collide(spark, fingerprint):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.choice([0, 3, 4, 5, 8, 9, 17, 33]))) for _ in range(120)]
    docs = documents(spark, list(enumerate(texts)))
    mark = lambda block: getattr(F, fingerprint)(block).cast("long")
    rows = exact_dedup.identify_texts(docs, block_bytes=4, fingerprint=mark).collect()
    names = {r["doc_id"]: r["identity"] for r in rows}
    assert len(names) == len(texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (names[i] == names[j]) == (a == b)


def test_names_do_not_depend_on_the_number_of_partitions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 20))) for _ in range(200)]
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            docs = documents(spark, list(enumerate(texts))).repartition(partitions)
            rows = exact_dedup.identify_texts(docs, block_bytes=4).select("doc_id", "identity").collect()
            found.append({r["doc_id"]: r["identity"] for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found[0]) == 200 and found[0] == found[1]


def test_duplicate_groups_of_odd_rows(spark):
    rows = grouped(documents(spark, [*ODD_TEXTS, (9, "one  two\tthree")]), block_bytes=1000)
    assert len(rows) == len(ODD_TEXTS) + 1
    three = [r for r in rows if r["doc_id"] in (1, 5, 9)]
    assert {(r["keep_id"], r["group_size"]) for r in three} == {(1, 4)}
    assert [r["doc_id"] for r in three if r["kept"]] == [1]
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[2]["keep_id"] == by_id[3]["keep_id"] == 2 and by_id[4]["keep_id"] == 4
    assert by_id[None]["kept"] and by_id[None]["keep_id"] is None
    assert by_id[4]["text_sha256"] == sha256(b" ").hexdigest()


def test_no_documents(spark):
    empty = documents(spark, [])
    assert grouped(empty) == [] and simhash.near_duplicates(empty).collect() == []


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [(7 * i, " ".join(rng.choices("Ab cd EF gh ij kl mn".split(), k=300))) for i in range(20)]
    texts += [(7 * i + 1, t + " gh" * (i % 4)) for i, (_, t) in enumerate(texts)] + [(1000, ""), (1001, None), (1002, "x")]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [brute_fingerprint(t) for _, t in sorted(texts)]
    ids = sorted(i for i, _ in texts)
    for i, root, mark in zip(ids, brute_components(prints, 4), prints):
        assert found[i]["fingerprint"] == f"{mark:016x}"
        assert found[i]["component_id"] == ids[root]


def test_odd_rows_keep_their_near_duplicate_rows(spark):
    rows = simhash.near_duplicates(documents(spark, ODD_TEXTS)).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in ODD_TEXTS)
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (2, 3, 4)} == {"0" * 16}


@pytest.mark.parametrize("group_prints", [simhash.GROUP_PRINTS, 20])
def test_trie_join_finds_every_link(spark, group_prints):
    """Dense clusters: each centre with many fingerprints a few bits away, chained ones too."""
    rng = random.Random(11)
    prints = set()
    for _ in range(8):
        at = rng.getrandbits(64)
        for _ in range(60):
            near = at
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                near ^= 1 << bit
            prints.add(near)
            at = near if rng.random() < 0.2 else at
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    links = simhash.near_fingerprints(frame, 4, group_prints).collect()
    place = {int(np.uint64(p).astype(np.int64)): i for i, p in enumerate(prints)}
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = find(place[a]), find(place[b])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(prints))] == brute_components(prints, 4)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6)]
    found = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
