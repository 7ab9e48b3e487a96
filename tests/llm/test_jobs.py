"""Columns of the ready-made jobs against plain versions, over a table with odd rows."""

from __future__ import annotations

import hashlib
import re
import time
import zlib

import pytest
import xxhash

from stellate.llm import jobs, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in jobs.read(spark, odd, "documents").select("doc_id", "text").collect()]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def same(df, expected) -> None:
    assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_leaks(spark, odd, texts):
    phrases: dict[tuple, set] = {}
    for item in jobs.read(spark, odd, "benchmark").collect():
        words = WORD.findall(lower(item.text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add(item.item_id)
    sizes = sorted({len(p) for p in phrases})
    expected = []
    for i, text in texts:
        words = WORD.findall(lower(text))
        hit, items = set(), set()
        for n in sizes:
            for at in range(len(words) - n + 1):
                if found := phrases.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        listed = ",".join(sorted(map(str, items)))
        expected.append((i, len(words), len(hit), len(items), sha256(listed), bool(hit)))
    same(jobs.benchmark_leaks(spark, odd), expected)


def known_secrets(text: str) -> list[tuple]:
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGNED, text) if len(m[1]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_known_secrets(spark, odd, texts):
    expected = []
    for i, text in texts:
        found = known_secrets(text)
        counts = [sum(f[1] == kind for f in found) for kind in range(3)]
        expected.append((i, *counts, sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found))))
    same(jobs.document_secrets(spark, odd).drop("spans"), expected)


def test_a_long_list_of_digests_is_scanned_in_linear_time():
    # Made-up digests, as in a long log of checksums.
    text = "\n".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(60_000)).encode()
    began = time.process_time()
    base, tested = secret_scan.scan(text)
    assert len(base) == 60_000 and not tested
    assert time.process_time() - began < 5


def test_equal_documents(spark, odd, texts):
    groups: dict[str, list[int]] = {}
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t)) for i, t in texts]
    for i, text in plain:
        groups.setdefault(text, []).append(i)
    found = jobs.equal_documents(spark, odd)
    same(found.drop("kept"), [(i, min(groups[t]), len(groups[t]), sha256(t)) for i, t in plain])
    kept = [r.doc_id for r in found.where("kept").collect()]
    assert sorted(kept) == sorted(map(min, groups.values()))


def test_near_equal_documents(spark, odd, texts):
    prints = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}
    for k, a in enumerate(distinct):
        for b in distinct[:k]:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    least: dict[int, int] = {}
    for (i, _), p in zip(texts, prints):
        least[group[p]] = min(i, least.get(group[p], i))
    same(jobs.near_equal_documents(spark, odd), [(i, f"{p:016x}", least[group[p]]) for (i, _), p in zip(texts, prints)])


def test_shards_of_documents(spark, odd, texts):
    rows = jobs.document_shards(spark, odd).collect()
    sizes = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts]
    same(jobs.document_shards(spark, odd).select("doc_id", "size", "text_crc32"), sizes)
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
