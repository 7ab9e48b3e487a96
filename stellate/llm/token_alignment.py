"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut a text's bytes. Where tokens of both end, the text is cut
into groups; tokens whose bytes overlap are linked. How often each pair of token
ids is linked corpus-wide is counted in dense vectors, one place for each
distinct pair by a minimal perfect hash. A second pass aligns the documents
again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from stellate.llm import dense_counts
from stellate.llm.perfect_hash import PerfectHash
from stellate.llm.text import written

BLOCK_PAIRS = 8_000_000  # distinct pairs whose counts are looked up in one pass, some 100 MB
CACHED_UNITS = 500_000  # aligned stretches of text that a task remembers
CACHED_CHARACTERS = 1 << 25
LONG_UNIT = 10_000  # characters
# A space behind a visible character, unless it ends the text. Neither tokenizer
# joins such a space to what stands before it, so both cut each unit on its own.
_UNIT_EDGE = re.compile(r" (?<=\S )(?!\Z)")
# How byte-level vocabularies cut a text before they merge bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a piece vocabulary with byte fallback."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]


class ByteTokens:
    """A byte-level vocabulary file, encoded by the faster of two libraries."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        # Printable Latin-1 characters stand for their own byte, the characters
        # from U+0100 on for the other bytes, in order.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        in_order = [*byte_of, *merged]  # single bytes, then tokens in the order of their merges
        self.bytes = [b""] * self.whole.get_vocab_size(with_added_tokens=True)
        for token in in_order:
            self.bytes[model["vocab"][token]] = bytes(map(byte_of.__getitem__, token))
        ranks = {self.bytes[model["vocab"][token]]: rank for rank, token in enumerate(in_order)}
        self.id_of = np.array([model["vocab"][token] for token in in_order], np.int64)
        self.short = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> np.ndarray:
        """Ids of all units in turn, each behind a space."""
        found = [np.empty(0, np.int64)]
        for long, run in groupby(units, lambda u: len(u) > LONG_UNIT):
            if long:  # very long runs of white space exhaust the faster library's stack
                found += [np.array(self.whole.encode(f" {u}", add_special_tokens=False).ids, np.int64) for u in run]
            else:
                found.append(self.id_of[self.short.encode_ordinary(" " + " ".join(run))])
        return np.concatenate(found)


class Places(dict):
    """The place of each unit, in the order in which they are first asked for."""

    def __missing__(self, unit: str) -> int:
        self[unit] = place = len(self)
        self.new.append(unit)
        return place


class Aligner:
    """Aligned units of text, each with its sizes, its pairs of ids and its groups as text.

    A pair (a, b) is the number ``b * size_a + a``.
    """

    def __init__(self, path_a: str, path_b: str):
        self.tokens_a = ByteTokens(path_a)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = piece_tokens(self.pieces)
        self.lengths_a = np.array([len(t) for t in self.tokens_a.bytes])
        self.lengths_b = np.array([len(t) for t in self.bytes_b])
        self.clear()

    def clear(self) -> None:
        self.place = Places()
        self.place.new = []
        self.groups: list[str] = []
        self.characters = 0
        self.intact = np.empty(0, bool)  # whether both tokenizers keep the unit's bytes
        self.sizes = np.empty((0, 4), np.int64)  # tokens a, tokens b, groups, links
        self.pairs = np.empty(0, np.int64)  # of all units in turn

    @property
    def full(self) -> bool:
        return len(self.place) > CACHED_UNITS or self.characters > CACHED_CHARACTERS

    def units(self, texts: list[str], with_groups: bool = True) -> list[np.ndarray]:
        """Each text's units, as places in this table, which takes up new ones."""
        cut = [_UNIT_EDGE.split(t) for t in texts]
        found = [np.fromiter(map(self.place.__getitem__, units), np.int64, len(units)) for units in cut]
        if self.place.new:
            self._add(self.place.new, with_groups)
            self.place.new = []
        return found

    def _add(self, units: list[str], with_groups: bool) -> None:
        self.characters += sum(map(len, units))
        texts = [f" {u}".encode() for u in units]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        of_byte = np.repeat(np.arange(len(units)), lengths)
        a, pieces = self.tokens_a.encode(units), self.pieces.encode(units, num_threads=1)
        b = np.fromiter(chain.from_iterable(pieces), np.int64)
        unit_a = of_byte[np.cumsum(self.lengths_a[a]) - 1]
        unit_b = np.repeat(np.arange(len(units)), np.fromiter(map(len, pieces), np.int64, len(units)))
        # Byte-level tokens keep every byte. Pieces do if they spell the same bytes.
        intact = np.bincount(unit_b, self.lengths_b[b], len(units)) == lengths
        spelled = b"".join(map(self.bytes_b.__getitem__, b[intact[unit_b]].tolist()))
        comparable = intact[of_byte]
        given = np.frombuffer(b"".join(texts), np.uint8)[comparable]
        intact[of_byte[comparable][given != np.frombuffer(spelled, np.uint8)]] = False
        a, unit_a, b = a[intact[unit_a]], unit_a[intact[unit_a]], b[intact[unit_b]]
        # What is left are two streams of tokens over the same bytes.
        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        first = np.searchsorted(end_b, end_a - self.lengths_a[a], "right")
        links = np.searchsorted(end_b, end_a, "left") + 1 - first
        closes_a = np.isin(end_a, end_b)
        sizes = [np.bincount(unit_a, w, len(units)) for w in (None, closes_a, links)]
        sizes.insert(1, np.bincount(unit_b[intact[unit_b]], minlength=len(units)))
        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        pairs = b[np.repeat(first, links) + within] * len(self.lengths_a) + np.repeat(a, links)
        if with_groups:
            listed = [_groups_as_text(a, closes_a), _groups_as_text(b, np.isin(end_b, end_a))]
            groups = map("|".join, zip(*listed))
            self.groups += [";".join(islice(groups, n)) for n in sizes[2].astype(int).tolist()]
        self.intact = np.concatenate([self.intact, intact])
        self.sizes = np.concatenate([self.sizes, np.stack(sizes, axis=1).astype(np.int64)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def pair_counts(self, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs and how often they are linked, if each unit is used ``uses`` times."""
        each = np.repeat(uses, self.sizes[:, 3])
        pairs, where = np.unique(self.pairs[each > 0], return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, where, each[each > 0])
        return pairs, counts


def _groups_as_text(ids: np.ndarray, closes: np.ndarray) -> list[str]:
    """Comma-joined ids of each group; ``closes`` marks its last one."""
    ends = np.where(closes, ";", ",").tolist()
    return "".join(map("%d%s".__mod__, zip(ids.tolist(), ends))).split(";")[:-1]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str, purpose: str) -> Aligner:
    """One table for all tasks of a worker process, which keeps what it has aligned."""
    return Aligner(path_a, path_b)


def linked_pairs(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(pair, n): links of each pair of ids in column ``text``, summed within tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b, "count")
        uses = np.zeros(len(aligner.place), np.int64)

        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in aligner.pair_counts(uses)], ["pair", "n"])

        for part in _parts(batches):
            if aligner.full:
                yield summed()
                aligner.clear()
                uses = uses[:0]
            documents = aligner.units([t for t in part.column("text").to_pylist() if t], with_groups=False)
            kept = [units for units in documents if aligner.intact[units].all()]
            now = np.bincount(np.concatenate([uses[:0], *kept]), minlength=len(aligner.place))
            now[: len(uses)] += uses
            uses = now
        yield summed()

    return texts.select("text").mapInArrow(count, "pair long, n long")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class PairCounts:
    """Corpus-wide counts of a block of pairs, by perfect hash.

    The block holds all pairs of the second ids in it, so it knows which of them is the most frequent.
    """

    def __init__(self, pairs: np.ndarray, size_a: int):
        self.hash, self.size_a = PerfectHash(pairs), size_a
        self.pairs = np.empty_like(pairs)
        self.pairs[self.hash(pairs)] = pairs

    def fill(self, counts: np.ndarray) -> None:
        self.counts = counts
        second = self.pairs // self.size_a
        highest = np.zeros(second.max(initial=-1) + 1, np.int64)
        np.maximum.at(highest, second, counts)
        self.best = counts == highest[second]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair and whether it is its second id's highest; zero for pairs of other blocks."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        places = self.hash(pairs)
        known = self.pairs[places] == pairs
        return self.counts[places] * known, self.best[places] & known


def count_pairs(partial: DataFrame, size_a: int) -> PairCounts:
    """Counts of all pairs in ``partial`` (pair, n), as dense vectors summed over its tasks."""
    distinct = partial.select("pair").distinct().toArrow()["pair"].to_numpy()
    table = PairCounts(distinct, size_a)
    sent = partial.sparkSession.sparkContext.broadcast(table.hash)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(sent.value.size, np.int64)
        for batch in batches:
            np.add.at(counts, sent.value(batch["pair"].to_numpy()), batch["n"].to_numpy())
        yield dense_counts.segment_rows(counts)

    table.fill(dense_counts.total_counts(partial.mapInArrow(scatter, dense_counts.ROW), len(distinct)))
    sent.unpersist()
    return table


def _alignment_totals(rows: DataFrame, table: PairCounts, path_a: str, path_b: str) -> DataFrame:
    """Every row of ``rows`` without its text, with its totals and the digest of its groups."""
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b, "measure")
        totals, links = np.zeros((0, len(_TOTALS)), np.int64), 0
        for part in _parts(batches):
            if aligner.full:
                aligner.clear()
                totals, links = totals[:0], 0
            texts = [t or "" for t in part.column("text").to_pylist()]
            documents = aligner.units(texts)
            known = len(totals)
            counts, best = sent.value.look_up(aligner.pairs[links:])
            links = len(aligner.pairs)
            sizes = aligner.sizes[known:]
            unit = np.repeat(np.arange(len(sizes)), sizes[:, 3])
            new = np.zeros((len(sizes), 2), np.int64)
            np.add.at(new, unit, np.stack([best, counts], axis=1).astype(np.int64))
            totals = np.concatenate([totals, np.concatenate([sizes, new], axis=1)])
            found, digests = np.zeros((len(documents), len(_TOTALS)), np.int64), [""] * len(documents)
            for i, (text, units) in enumerate(zip(texts, documents)):
                if text and aligner.intact[units].all():
                    found[i] = totals[units].sum(axis=0)
                    groups = ";".join([aligner.groups[u] for u in units.tolist()])
                    digests[i] = hashlib.sha256(groups.encode()).hexdigest()
            kept = part.drop_columns(["text"])
            columns = [*kept.columns, *map(pa.array, found.T), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, *_TOTALS, "groups_sha256"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(measure, f"{kept}, {', '.join(f'{c} long' for c in _TOTALS)}, groups_sha256 string")


def align_tokenizers(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how usual that is.

    ``path_a`` is a byte-level vocabulary (JSON), ``path_b`` a piece model; both
    read a space and then the text. Returned per row: tokens of each (``n_a``,
    ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its second id), ``count_sum`` (corpus-wide counts of all
    links added up) and ``groups_sha256``. Null and empty texts, and texts whose
    bytes one tokenizer doesn't keep, have zeros and an empty digest, and count
    for nothing. Repeated rows count each time.

    With more than ``block_pairs`` distinct pairs the counts are looked up in
    several passes, so tasks and driver hold a block of them at a time.
    """
    size_a = Tokenizer.from_file(path_a).get_vocab_size(with_added_tokens=True)
    partial = written(linked_pairs(docs, path_a, path_b), "linked-pairs")
    blocks = max(1, -(-partial.select("pair").distinct().count() // block_pairs))
    rows = docs.select(id_col, "text")
    if blocks == 1:
        return _alignment_totals(rows, count_pairs(partial, size_a), path_a, path_b)
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    block = F.pmod(F.xxhash64(F.floor(F.col("pair") / size_a)), F.lit(blocks))
    passes = None
    for i in range(blocks):
        table = count_pairs(partial.where(block == i), size_a)
        one = written(_alignment_totals(rows, table, path_a, path_b), "alignment-pass")
        passes = one if passes is None else passes.unionByName(one)
    same = [F.first(c).alias(c) for c in (id_col, *_TOTALS[:4], "groups_sha256")]
    sums = [F.sum(c).alias(c) for c in _TOTALS[4:]]
    return passes.groupBy("_row").agg(*same, *sums).select(id_col, *_TOTALS, "groups_sha256")
