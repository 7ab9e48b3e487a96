"""Near-duplicates by SimHash fingerprints joined through binary tries.

A document's 64-bit fingerprint takes, bit by bit, the majority of its shingles'
hashes. Fingerprints a few bits apart are found by walking pairs of trie nodes
down together, adding up differing bits and dropping a pair once it exceeds the
allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from stellate.llm.components import component_roots
from stellate.llm.text import LOWER_ASCII, utf8, written

BITS = 64
SEED = 42
PAIRS_AT_ONCE = 1 << 20  # node pairs expanded together
COMPONENT_PARTS = 16  # tasks that share the fingerprints of one component
GROUP_PRINTS = 200_000  # fingerprints joined in one task before their group is split
AGREEING = (2, 4, 8)  # blocks of bits that a group agrees on, for ever denser fingerprints
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, n_words: int) -> list[int]:
    """XXH64 of every run of ``n_words`` words; a shorter text is one run, an empty one none."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= n_words:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-n_words]])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), (ends[n_words - 1 :] - 1).tolist())]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of each group of consecutive ``hashes``; an empty group has zero.

    Bits are counted eight at a time: byte lanes of a 64-bit word add up for as
    many as 255 hashes before they are widened.
    """
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    chunks = -(-sizes[filled] // 255)
    first_chunk = np.cumsum(chunks) - chunks
    group_start = np.cumsum(sizes[filled]) - sizes[filled]
    within = np.arange(chunks.sum()) - np.repeat(first_chunk, chunks)
    starts = np.repeat(group_start, chunks) + 255 * within
    counts = np.zeros((len(filled), BITS), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        by_byte = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts[:, bit::8] = np.add.reduceat(by_byte, first_chunk, axis=0)
    major = 2 * counts > sizes[filled, None]
    out[filled] = (major.astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def fingerprint(shingle_words: int):
    """Column function from a text column to its fingerprint, as a signed long."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        prints, hashes, sizes, held = [], [], [], 0
        for text in [*utf8(texts), None]:
            if text is None or held > 1_000_000:
                flat = np.fromiter((h for part in hashes for h in part), np.uint64, held)
                prints.append(majority_bits(flat, np.array(sizes, np.int64)))
                hashes, sizes, held = [], [], 0
            if text is not None:
                hashes.append(shingle_hashes(text, shingle_words))
                sizes.append(len(hashes[-1]))
                held += sizes[-1]
        return pa.array(np.concatenate(prints).view(np.int64))

    return column


def trie_links(prints: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct fingerprints within ``distance`` bits and one group.

    ``prints`` are sorted within each group and groups stand together, so a trie
    node is a range of positions. Node pairs go down one bit at a time.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1, append=groups[-1] + 1))
    lo, hi = edges[:-1], edges[1:]
    ones: dict[int, np.ndarray] = {}

    def split(bit: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """First position in each range whose ``bit`` is set."""
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return hi - (ones[bit][hi] - ones[bit][lo])

    larger = hi - lo > 1
    stack = [(BITS - 1, lo[larger], hi[larger], lo[larger], hi[larger], np.zeros(larger.sum(), np.int8))]
    while stack:
        bit, alo, ahi, blo, bhi, differ = stack.pop()
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            stack += [(bit, *(x[part] for x in (alo, ahi, blo, bhi, differ))) for part in (slice(half), slice(half, None))]
            continue
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():  # two leaves: their remaining bits settle it
            a, b = alo[single], blo[single]
            near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
            if near.any():
                yield a[near], b[near]
            alo, ahi, blo, bhi, differ = (x[~single] for x in (alo, ahi, blo, bhi, differ))
        if not len(alo) or bit < 0:
            continue
        amid, bmid = split(bit, alo, ahi), split(bit, blo, bhi)
        own = alo == blo  # a node paired with itself has its mixed children once
        children = [
            (alo, amid, blo, bmid, differ),
            (amid, ahi, bmid, bhi, differ),
            (alo, amid, bmid, bhi, differ + 1),
            *([tuple(x[~own] for x in (amid, ahi, blo, bmid, differ + 1))] if not own.all() else []),
        ]
        joined = [np.concatenate(x) for x in zip(*children)]
        alive = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= distance)
        stack.append((bit - 1, *(x[alive] for x in joined)))


def spanning_links(prints: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``trie_links`` connects, one at most per fingerprint."""
    root = np.arange(len(prints))
    for a, b in trie_links(prints, groups, distance):
        while True:
            ra, rb = root[a], root[b]
            open_ = ra != rb
            if not open_.any():
                break
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def _bands(distance: int, agreeing: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree on all bits of at least one.

    The bits form ``distance + agreeing`` blocks. Differing bits touch
    ``distance`` of them at most, so the others agree; there is one mask for
    each choice of ``agreeing`` blocks.
    """
    edges = np.linspace(0, BITS, distance + agreeing + 1).astype(int).tolist()
    blocks = [((1 << (end - start)) - 1) << start for start, end in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_fingerprints(
    prints: DataFrame, distance: int, group_prints: int = GROUP_PRINTS, agreeing: tuple[int, ...] = AGREEING
) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``fp`` within ``distance`` bits.

    ``fp`` holds distinct values. Tries are joined within groups that agree on a
    band, some 21 bits at distance 4, so the work spreads over as many tasks as
    there are groups and a link is found in every band it agrees on.

    Texts with much in common can crowd into one group. The fingerprints of
    groups of more than ``group_prints`` are grouped again by bands of more bits,
    which finds the same links in smaller groups.
    """
    masks = enumerate(_bands(distance, agreeing[0]))
    band = F.explode(F.array(*(F.struct(F.lit(i).alias("band"), F.lit(_signed(m)).alias("mask")) for i, m in masks)))
    rows = prints.select("fp", band.alias("b")).select(
        F.xxhash64(F.col("fp").bitwiseAND(F.col("b.mask")), "b.band").alias("grp"), "fp"
    )
    if len(agreeing) == 1:
        return _links_in_groups(rows, distance)
    crowded = written(rows.groupBy("grp").count().where(F.col("count") > group_prints).select("grp"), "crowded-groups")
    if crowded.isEmpty():
        return _links_in_groups(rows, distance)
    dense = written(rows.join(crowded, "grp", "left_semi").select("fp").distinct(), "crowded-fingerprints")
    return _links_in_groups(rows.join(crowded, "grp", "left_anti"), distance).unionByName(
        near_fingerprints(dense, distance, group_prints, agreeing[1:])
    )


def _links_in_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect what is near within each group ``grp`` of fingerprints ``fp``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in batches:
            groups = np.concatenate([kept[0], batch.column(0).to_numpy()])
            fps = np.concatenate([kept[1], batch.column(1).to_numpy().view(np.uint64)])
            if not len(groups):
                continue
            last = np.searchsorted(groups, groups[-1])  # the last group may go on in the next batch
            kept = (groups[last:], fps[last:])
            if last:
                yield found(groups[:last], fps[:last])
        if len(kept[0]):
            yield found(*kept)

    def found(groups: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((fps, groups))
        a, b = spanning_links(fps[order], groups[order], distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart. Null and empty texts have
    fingerprint zero and are linked like any other; rows that repeat an id are
    repeated in the result. A component whose rows all lack an id has a null one.
    """
    marked = written(docs.select(id_col, fingerprint(shingle_words)("text").alias("fp")), "fingerprints")
    firsts = written(marked.groupBy("fp").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    linked = written(component_roots(near_fingerprints(firsts.select("fp"), distance)), "fingerprint-roots")
    members = linked.unionByName(linked.select(F.col("root").alias("node"), "root").distinct())
    members = written(members.join(firsts, F.col("node") == F.col("fp")).select("fp", "root", "first"), "linked-fingerprints")
    # A component can hold very many fingerprints: they meet copies of its one row in several tasks.
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    least = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COMPONENT_PARTS - 1))))
    part = F.pmod(F.xxhash64("fp"), F.lit(COMPONENT_PARTS)).cast("int").alias("part")
    named = members.select(F.col("fp").alias("node"), "root", part).join(least, ["root", "part"]).select("node", "component_id")
    component = F.coalesce("component_id", "first").alias("component_id")
    components = written(
        firsts.join(named, F.col("fp") == F.col("node"), "left").select("fp", component), "fingerprint-components"
    )
    return marked.join(components, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
