"""Find and remove benchmark passages in training texts.

Each batch of documents is a shard with an FM-index of its own over words. All
phrases of the benchmark are searched in it backwards, their occurrences are
located from sampled positions, and overlapping ones merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stellate.llm.fm_index import FMIndex
from stellate.llm.text import WORD_BYTES, utf8, written

WINDOW = 10  # words of a phrase
SHARD_WORDS = 1 << 20  # indexed words of one shard, unless a single run is longer
BLOCK_BYTES = 8 << 20  # benchmark text that one pass searches; its phrases take some 200 MB
_WORD = re.compile(rb"[^ ]+")


class Phrases:
    """Distinct windows of the benchmark items and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids: list[str] = []
        windows = [np.zeros((0, window), np.int32)]
        for item, text in items:
            words = text.translate(WORD_BYTES).split()
            if words:
                numbers = np.zeros(max(window, len(words)), np.int32)
                numbers[: len(words)] = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                windows.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
                self.ids.append(item)
        holders = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(w) for w in windows[1:]])
        rows = np.concatenate(windows)
        order = np.lexsort(rows.T)
        rows = rows[order]
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        self.symbols = rows[first]
        self.lengths = np.count_nonzero(self.symbols, axis=1)
        self.shortest = int(self.lengths.min(initial=window))
        # The items of phrase p are holders[bounds[p] : bounds[p + 1]].
        self.holders = holders[order]
        self.bounds = np.append(np.flatnonzero(first), len(rows))

    def items(self, phrase: int) -> list[str]:
        """Ids of the items that hold a phrase; one that holds it twice is listed twice."""
        return [self.ids[i] for i in self.holders[self.bounds[phrase] : self.bounds[phrase + 1]]]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every occurrence in one shard of word numbers."""
        index = FMIndex(words, len(self.vocabulary) + 1)
        lo, hi = index.ranges(self.symbols, self.lengths)
        sizes = np.maximum(hi - lo, 0)
        phrase = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return phrase, index.locate(lo[phrase] + within)

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text: its word count, merged [first, last) word spans, and item ids.

        Words outside the benchmark's vocabulary are part of no phrase, so they
        only separate runs, and runs shorter than every phrase aren't indexed.
        """
        get = self.vocabulary.get
        numbers = []
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            numbers.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        counts = np.array([len(n) for n in numbers], np.int64)
        found: list[tuple[int, list, set]] = [(int(n), [], set()) for n in counts]
        if not len(self.lengths):
            return [(n, [], []) for n, _, _ in found]
        # A zero after each text keeps runs within it.
        sequence = np.concatenate([x for n in numbers for x in (n, [0])]) if texts else np.zeros(0, np.int32)
        text_start = np.concatenate([[0], np.cumsum(counts + 1)])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], sequence > 0, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        shard_of = (np.cumsum(ends - starts) - (ends - starts)) // SHARD_WORDS
        for shard in np.unique(shard_of):
            s, e = starts[shard_of == shard], ends[shard_of == shard]
            sizes = e - s + 1  # with the zero behind each run
            place = np.repeat(s - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            phrase, at = self.occurrences(sequence[place])
            if not len(phrase):
                continue
            first = place[at]
            cover = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + self.lengths[phrase], -1)
            spans = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8)))
            owner = np.searchsorted(text_start, spans[::2], "right") - 1
            for text, a, b in zip(owner.tolist(), spans[::2].tolist(), spans[1::2].tolist()):
                found[text][1].append((a - int(text_start[text]), b - int(text_start[text])))
            texts_of = np.searchsorted(text_start, first, "right") - 1
            for text, row in np.unique(np.column_stack([texts_of, phrase]), axis=0).tolist():
                found[text][2].update(self.items(row))
        return [(n, sorted(spans), sorted(items)) for n, spans, items in found]


def block_count(benchmark: DataFrame, block_bytes: int) -> int:
    """Blocks of about ``block_bytes`` that the benchmark's texts fill, one at least."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return -(-size // block_bytes) or 1


def phrase_blocks(benchmark: DataFrame, window: int, block_bytes: int = BLOCK_BYTES) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_bytes`` of text.

    A null id is listed as an empty string; null texts hold no words.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    blocks = block_count(items, block_bytes)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield Phrases([(r["item"], (r["text"] or "").encode()) for r in part.collect()], window)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``id_col``, ``n_words``, ``spans`` and ``items`` of every whole text.

    ``spans`` are merged [first, last) ranges of words that stand inside any
    phrase of ``window`` consecutive benchmark words (an item with fewer words
    is one phrase); ``items`` are the sorted ids of the items found. Texts that
    are null, empty or without words have none. Repeated rows repeat.

    A benchmark of more than ``block_bytes`` is searched in several passes. Each
    pass stores its hits and frees its phrases before the next, so what the driver
    and the tasks hold at once stays bounded.
    """
    selected = docs.select(F.col(id_col).alias("_id"), F.xxhash64("text").alias("_mark"), "text")
    kind = selected.schema["_id"].dataType.simpleString()
    columns = f"_id {kind}, _mark long, n_words long, spans array<struct<first: long, last: long>>, items array<string>"
    single, passes = block_count(benchmark, block_bytes) == 1, []
    for phrases in phrase_blocks(benchmark, window, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        del phrases

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = shared.value.search(utf8(batch.column(2)))
                spans = [[{"first": a, "last": b} for a, b in spans] for _, spans, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        batch.column(1),
                        pa.array([n for n, _, _ in found], pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        pa.array([items for _, _, items in found], pa.list_(pa.string())),
                    ],
                    ["_id", "_mark", "n_words", "spans", "items"],
                )

        found = selected.mapInArrow(search, columns)
        if not single:
            # The first pass keeps every document, later ones only those with a hit.
            found = written(found.where(F.size("items") > 0) if passes else found, "benchmark-hits")
            shared.destroy()
        passes.append(found)
    found = passes[0] if single else _merged(passes)
    return found.select(F.col("_id").alias(id_col), "n_words", "spans", "items")


def _merged(passes: list[DataFrame]) -> DataFrame:
    """One row per document from the rows of several passes over the same documents.

    Passes after the first hold only rows with a hit. Rows that repeat an id and a text have equal results, so they are
    merged once and then repeated.
    """
    together = passes[0].withColumn("copies", F.lit(1))
    for found in passes[1:]:
        together = together.unionByName(found.withColumn("copies", F.lit(0)))
    rows = together.groupBy("_id", "_mark", "n_words").agg(
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.sum("copies").alias("copies"),
    )
    # Sorted spans merge from left to right.
    joined = F.aggregate(
        "spans",
        F.slice("spans", 1, 1),
        lambda done, s: F.when(
            s["first"] <= F.element_at(done, -1)["last"],
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return rows.withColumn("spans", joined).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them; a line break marks each cut."""
    words = [m.span() for m in _WORD.finditer(text.translate(WORD_BYTES))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last - 1][1]
    kept.append(text[at:])
    return "\n".join(part.decode("utf-8", "replace").strip() for part in kept).strip()


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with benchmark passages cut out of column ``text``; all columns stay.

    A cut can bring new words together, so a text is searched again until no
    phrase is left. A document of which no word remains is dropped; documents
    without a hit, null and empty texts included, pass unchanged. The result is
    the same whether or not the benchmark is larger than ``block_bytes``.
    """
    if block_count(benchmark, block_bytes) > 1:
        return _cut_in_rounds(docs, benchmark, window, block_bytes)
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(next(phrase_blocks(benchmark, window, block_bytes)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            hit, keep = list(range(len(texts))), np.ones(len(texts), bool)
            while hit:
                found = shared.value.search([(texts[i] or "").encode() for i in hit])
                again = [(i, spans) for i, (_, spans, _) in zip(hit, found) if spans]
                for i, spans in again:
                    texts[i] = cut_words(texts[i].encode(), spans)
                    keep[i] = bool(texts[i].encode().translate(WORD_BYTES).split())
                hit = [i for i, _ in again if keep[i]]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))

    return docs.mapInArrow(cut, docs.schema)


def _cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its spans; null if no word remains."""
    cut = [cut_words(t, [(s["first"], s["last"]) for s in found]) for t, found in zip(utf8(texts), spans.to_pylist())]
    return pa.array([t if t.encode().translate(WORD_BYTES).split() else None for t in cut], pa.string())


def _cut_in_rounds(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """``remove_passages`` for a benchmark of several blocks.

    Each round finds the spans of all blocks in the same texts and cuts them
    together. Only texts that were cut go into the next round.
    """
    cut_texts = F.arrow_udf(_cut_texts, "string")
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-rows")
    texts, rounds = rows.select("key", "row.text"), []
    while True:
        found = find_passages(texts, benchmark, window, "key", block_bytes).where(F.size("spans") > 0)
        cut = texts.join(found.select("key", "spans"), "key").select("key", cut_texts("text", "spans").alias("text"))
        texts = written(cut, "cut-texts")
        if texts.isEmpty():
            break
        rounds.append(texts.select("key", "text", F.lit(len(rounds)).alias("round")))
    if not rounds:
        return rows.select("row.*")
    latest = reduce(DataFrame.unionByName, rounds).groupBy("key").agg(F.max_by("text", "round").alias("text"), F.max("round").alias("round"))
    joined = rows.join(latest, "key", "left").where(F.col("round").isNull() | F.col("text").isNotNull())
    text = F.coalesce("text", "row.text").alias("text")
    return joined.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
