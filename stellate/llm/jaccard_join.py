"""Exact Jaccard self-join of word n-gram sets through a token-group matrix.

Sets that share a rare shingle are partitioned into groups. The matrix says
which groups hold a shingle, so a set finds the groups that may hold a partner.
Each group keeps the union of its members' shingles; a set whose overlap with
that union is below what the threshold needs is turned away, and only for the
others are the group's members compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stellate.llm import dense_counts
from stellate.llm.components import component_roots
from stellate.llm.text import LOWER_ASCII, utf8, written

BUCKET_BITS = 20  # of a shingle's hash, for the table that tells rare from frequent
GROUP_SHINGLES = 1_000_000  # in a group's members, some 8 MB
BROADCAST_VISITS = 500_000  # some 40 MB; beyond it the texts of sets to compare are shuffled
COMPARED_AT_ONCE = 1 << 20  # counters and shared shingles held while a group is open
CACHED_WORDS = 500_000
_LOW = np.uint64(64 - BUCKET_BITS)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    """One table for all tasks of a worker process."""
    return WordHashes()


def shingle_set(text: bytes, n_words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``n_words`` words; a shorter text is one run."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    run = min(n_words, len(words))
    runs = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):  # a polynomial in the words' hashes, so their order counts
        runs = (runs ^ runs >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + each[i : len(each) - run + 1 + i]
    return np.unique(runs * np.uint64(0x9E3779B97F4A7C15))


def _describe_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """``n`` and ``set_id`` of every document, followed by each task's counts of shingles by bucket."""
    names = ["id", "mark", "n", "set_id", "segment", "branch", "counts"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            sizes, digests = [], []
            for text in utf8(batch["text"]):
                found = shingle_set(text, n_words, _word_hashes())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                np.add.at(buckets, (found >> _LOW).astype(np.int64), 1)
            columns = [batch["id"], batch["mark"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            empty = [pa.nulls(len(sizes), t) for t in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + empty, names)
            id_type = batch["id"].type
        if buckets.any():
            counted = dense_counts.segment_rows(buckets)
            empty = [pa.nulls(len(counted), t) for t in (id_type, pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays(empty + counted.columns, names)

    rows = docs.select("id", F.xxhash64("text").alias("mark"), "text")
    return rows.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, mark long, n long, set_id binary, {dense_counts.ROW}")


def rare_first(counts: np.ndarray) -> np.ndarray:
    """Rank of each bucket by its count, as the leading bits of a shingle's new name."""
    rank = np.empty(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return rank << _LOW


def renamed(shingles: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The same set under names that sort rare shingles before frequent ones."""
    low = shingles & ((np.uint64(1) << _LOW) - np.uint64(1))
    return np.sort(rank[(shingles >> _LOW).astype(np.int64)] | low)


def _least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares at least with any partner."""
    return -(-size * percent // 100)


def _listed_in_common(size: int, percent: int) -> int:
    """How many of their listed shingles two partners share, if the smaller has ``size``."""
    return -(-size * (100 - percent) // 200)


def _rare_shingles(docs: DataFrame, rank, n_words: int, percent: int) -> DataFrame:
    """``set_id``, ``n`` and the rarest shingles of every document.

    A set lists the shingles that it can lack in a partner, and half as many more.
    So of any two partners' lists at least that surplus is in common.
    """

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, rare = [], [], []
            for text in utf8(batch["text"]):
                found = shingle_set(text, n_words, _word_hashes())
                if size := len(found):
                    names.append(xxhash.xxh3_128_digest(found.tobytes()))
                    sizes.append(size)
                    listed = size - _least_overlap(size, percent) + _listed_in_common(size, percent)
                    rare.append(renamed(found, rank.value)[:listed].view(np.int64))
            columns = [pa.array(names, pa.binary()), pa.array(sizes, pa.int32()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "rare"])

    return docs.select("text").mapInArrow(list_rare, "set_id binary, n int, rare array<long>")


def _enough_in_common(percent: int) -> Column:
    """Whether ``common`` listed shingles can belong to a partner of a set of size ``n``."""
    smallest = F.ceil(F.col("n") * percent / 100)
    return F.col("common") >= F.ceil(smallest * (100 - percent) / 200)


def _promising_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(set_key, n, shingle, held): listed shingles of sets that have enough in common with others.

    ``held`` adds up the sizes of all sets that list the shingle. A set that goes
    takes its shingles along, so a second look removes more. Partners keep each other.
    """
    listed = sets.select(F.xxhash64("set_id").alias("set_key"), "n", F.explode("rare").alias("shingle"))
    for _ in range(2):
        shared = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("held")).where("sets > 1")
        listed = written(listed.join(shared.drop("sets"), "shingle").select("set_key", "n", "shingle", "held"), "listed-shingles")
        enough = listed.groupBy("set_key", "n").agg(F.count(F.lit(1)).alias("common")).where(_enough_in_common(percent))
        listed = listed.join(enough.select("set_key"), "set_key", "left_semi").drop("held")
    return written(listed.join(shared.select("shingle", "held"), "shingle"), "promising-sets")


def _groups_to_visit(sets: DataFrame, percent: int, group_shingles: int) -> DataFrame:
    """(set_key, grp, visiting): the home group of each set and the others that may hold a partner.

    A set's home is its listed shingle that most sets list, so sets that are alike
    meet there; homes with more than ``group_shingles`` shingles are split. The matrix tells how many members of
    a group list a shingle. A set meets a group only if enough of its listed
    shingles are listed there too; of two groups one visits the other.
    """
    listed = _promising_sets(sets, percent)
    parts = F.ceil(F.col("most.held") / group_shingles)
    home = F.xxhash64("most.shingle", F.pmod(F.xxhash64("set_key"), parts)).alias("home")
    most = F.max(F.struct("held", "shingle")).alias("most")
    homes = written(listed.groupBy("set_key").agg(most).select("set_key", home), "home-groups")
    placed = written(listed.join(homes, "set_key").select("shingle", "set_key", "n", "home"), "placed-shingles")
    matrix = placed.groupBy("shingle", F.col("home").alias("grp")).agg(
        F.count(F.lit(1)).alias("members"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    fits = (F.col("n") * percent <= F.col("most") * 100) & (F.col("least") * percent <= F.col("n") * 100)
    other = (F.col("grp") > F.col("home")) | ((F.col("grp") == F.col("home")) & (F.col("members") > 1))
    met = placed.join(matrix, "shingle").where(other & fits)
    met = met.groupBy("set_key", "n", "grp", (F.col("grp") > F.col("home")).alias("visiting"))
    met = met.agg(F.count(F.lit(1)).alias("common")).where(_enough_in_common(percent)).select("set_key", "grp", "visiting")
    met = written(met, "groups-met")
    # Those who are visited open their home as well.
    hosts = met.where("visiting").select("grp").distinct().join(homes, F.col("grp") == F.col("home"))
    return met.unionByName(hosts.select("set_key", "grp", F.lit(False).alias("visiting"))).distinct()


class Group:
    """The members of a group: the union of their shingles, and who holds each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array(list(map(len, sets)), np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.start, self.held = np.unique(shingles[order], return_index=True, return_counts=True)

    def partners(self, sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(set, member) pairs at or above the threshold."""
        sizes = np.array(list(map(len, sets)), np.int64)
        shingles = np.concatenate(sets)
        place = np.minimum(np.searchsorted(self.union, shingles), len(self.union) - 1)
        known = self.union[place] == shingles
        owner = np.repeat(np.arange(len(sets)), sizes)
        near = np.bincount(owner[known], minlength=len(sets)) >= _least_overlap(sizes, self.percent)
        known &= near[owner]
        place, owner = place[known], owner[known]
        work = np.cumsum(np.bincount(owner, self.held[place], len(sets)) + len(self.sizes))
        edges = np.searchsorted(work, np.arange(0, work[-1] + COMPARED_AT_ONCE, COMPARED_AT_ONCE))
        for lo, hi in zip(edges, [*edges[1:], len(sets)]):
            part = slice(*np.searchsorted(owner, [lo, hi]))
            if part.start == part.stop:
                continue
            held = self.held[place[part]]
            within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            member = self.holders[np.repeat(self.start[place[part]], held) + within]
            pair = np.repeat(owner[part] - lo, held) * len(self.sizes) + member
            common = np.bincount(pair, minlength=(hi - lo) * len(self.sizes)).reshape(hi - lo, -1)
            either = sizes[lo:hi, None] + self.sizes - common
            a, b = np.nonzero((100 * common >= self.percent * either) & near[lo:hi, None])
            yield a + lo, b


def _roots(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest position that each of ``size`` nodes is connected to."""
    root = np.arange(size)
    for a, b in links:
        while (root[a] != root[b]).any():
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _open_groups(visits: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all partners, from rows (grp, visiting, node, shingles)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, nodes, group, root = None, [], [], None, None

        def linked(a: pa.Array, b: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([a, b], ["a", "b"])

        def close_members() -> Iterator[pa.RecordBatch]:
            nonlocal group, root, nodes
            group, nodes = Group(members, percent), pa.concat_arrays(nodes)
            root = _roots(len(members), group.partners(members))
            joined = np.flatnonzero(root != np.arange(len(root)))
            yield linked(nodes.take(pa.array(joined)), nodes.take(pa.array(root[joined])))

        for batch in batches:
            ids, visiting = batch["grp"].to_numpy(), batch["visiting"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(ids) != 0) | (np.diff(visiting.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                sets = [np.frombuffer(s, np.uint64) for s in part["shingles"].to_pylist()]
                if ids[lo] != current:
                    if members and group is None:
                        yield from close_members()
                    current, members, nodes, group, root = ids[lo], [], [], None, None
                if not visiting[lo]:
                    members += sets
                    nodes.append(part["node"])
                    continue
                if group is None:
                    yield from close_members()
                for a, b in group.partners(sets):
                    pairs = np.unique(np.stack([a, root[b]]), axis=1)
                    yield linked(part["node"].take(pa.array(pairs[0])), nodes.take(pa.array(pairs[1])))
        if members and group is None:
            yield from close_members()

    node = visits.schema["node"].dataType.simpleString()
    rows = visits.repartition("grp").sortWithinPartitions("grp", "visiting")
    return rows.mapInArrow(links, f"a {node}, b {node}")


def _with_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """Column ``text`` replaced by ``shingles``, the bytes of its sorted set."""
    rest = [c for c in docs.columns if c != "text"]

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, n_words, _word_hashes()).tobytes() for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(sets, pa.binary())], [*rest, "shingles"])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.mapInArrow(shingled, f"{kept}, shingles binary")


def similar_documents(
    docs: DataFrame, n_words: int = 3, percent: int = 90, id_col: str = "doc_id", group_shingles: int = GROUP_SHINGLES
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of ``n_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 at least; ``component_id`` is the
    smallest id that links lead to. Equal sets are compared once. Texts that are
    null or have no word link with nothing. Rows that repeat an id are repeated;
    a component in which no row has an id has a null one.

    Shingles are told apart by 64-bit hashes. Every link is found, whatever the
    groups: how frequent a bucket of shingles is only decides where to look first.
    """
    docs = docs.select(F.col(id_col).alias("id"), "text")
    described = written(_describe_sets(docs, n_words), "shingle-sets")
    marks = described.where("segment IS NULL").select("id", "mark", "n", "set_id")
    buckets = described.where("segment IS NOT NULL").select("segment", "branch", "counts")
    counts = dense_counts.total_counts(buckets, 1 << BUCKET_BITS)
    rank = docs.sparkSession.sparkContext.broadcast(rare_first(counts))
    node = F.struct(F.col("id").isNull().alias("missing"), "id", "mark")  # the least one names its component
    sets = written(marks.where("n > 0").groupBy("set_id").agg(F.min(node).alias("node")), "distinct-sets")

    rare = written(_rare_shingles(docs, rank, n_words, percent).dropDuplicates(["set_id"]), "rare-shingles")
    visits = _groups_to_visit(rare, percent, group_shingles)
    visits = visits.groupBy("set_key").agg(F.collect_list(F.struct("grp", "visiting")).alias("visits"))
    visits = visits.join(sets, F.col("set_key") == F.xxhash64("set_id")).select("node", "visits")
    visits = written(visits, "sets-to-compare")
    same = (F.xxhash64("text") == F.col("node.mark")) & F.col("id").eqNullSafe(F.col("node.id"))
    few = visits.agg(F.coalesce(F.sum(F.size("visits")), F.lit(0))).first()[0] <= BROADCAST_VISITS
    texts = docs.join(F.broadcast(visits) if few else visits, same).select("node", "visits", "text")
    texts = _with_shingles(texts, n_words)
    opened = texts.select("node", "shingles", F.explode("visits").alias("v")).select("v.*", "node", "shingles")
    roots = written(component_roots(_open_groups(opened, percent)), "set-roots")

    component = F.coalesce("root.id", "node.id").alias("component_id")
    found = sets.join(roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    found = written(found.select("set_id", component), "set-components")
    linked = marks.where("n > 0").join(found, "set_id").select("id", "n", "component_id")
    alone = marks.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
