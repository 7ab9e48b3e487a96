"""Pack tokenised documents into training sequences without reordering them.

The documents of a partition form one stream of tokens. Sequences are windows of
that stream; dynamic programming chooses where they end, at document ends,
sentence ends or, within overlong sentences, anywhere, so that padding and the
penalties for cut documents add up to the least.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stellate.llm.text import LOWER_ASCII, utf8

END_ID = 2  # closes every document
SENTENCE_PENALTY = 32  # padding tokens that a cut between sentences is worth
INSIDE_PENALTY = 256  # the same for a cut inside a sentence
BLOCK_TOKENS = 1 << 22  # tokens whose cuts are chosen together
CACHED_WORDS = 300_000  # in each of two generations
_SENTENCE_END = re.compile(r"[.!?]+[\"')\]]*</w>")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Little-endian 32-bit ids of each word, as the tokenizer encodes it.

    The tokenizer drops white space and lower-cases, and never joins letters
    with punctuation, so a text's ids are those of its words in turn and a
    word's ids are those of its letters and of the marks behind them. Texts that
    could spell a special token go through the tokenizer whole.

    Words live in two generations: once the younger is full it becomes the
    older, and words met again move up, so frequent words stay.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for t, i in vocabulary.items() if _SENTENCE_END.fullmatch(t)]] = True
        # The characters that stand for single bytes in the vocabulary: printable
        # Latin-1 characters for themselves, others by the next free code points.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.byte_chars = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.translate(LOWER_ASCII).split()))

    def __missing__(self, word: bytes) -> bytes:
        if known := self.older.get(word):
            self[word] = known
            return known
        letters = word.rstrip(b".,;:!?")
        # Lower-casing can put an accent last, which belongs to the marks behind it.
        if len(letters) < len(word) and letters.decode("utf-8", "replace").lower()[-1:].isalnum():
            ids = self[letters] + self[word[len(letters) :]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(text) <= "\xff":
                encoded = text.lower().encode().decode("latin-1").translate(self.byte_chars)
                ids = _packed([t.id for t in self.tokenizer.model.tokenize(encoded)])
            else:
                ids = self._whole(word)
        self[word] = ids
        return ids

    def _whole(self, text: bytes) -> bytes:
        return _packed(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def trim(self) -> None:
        """Start a new generation once this one is full."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """One table for all tasks of a worker process."""
    return WordTokens(path)


def choose_cuts(places: list[int], penalties: list[int], capacity: int) -> list[int]:
    """Ends of the windows that cover the stream up to ``places[-1]`` at least cost.

    A window ends at one of the ascending ``places`` and costs its padding and
    that place's penalty. Neighbouring places are at most ``capacity`` apart.
    The queue holds possible starts with ascending cost, so its head is the
    best start within reach.
    """
    queue = deque([(0, 0, -1)])  # cost plus place, place, index
    before = []
    for index, (place, penalty) in enumerate(zip(places, penalties)):
        while place - queue[0][1] > capacity:
            queue.popleft()
        best, _, start = queue[0]
        before.append(start)
        value = best + capacity + penalty  # the place itself cancels out
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, index))
    cuts, index = [], len(places) - 1
    while index >= 0:
        cuts.append(places[index])
        index = before[index]
    return cuts[::-1]


class _Stream:
    """Documents waiting to be cut into sequences."""

    def __init__(self, tokens: WordTokens, capacity: int, first_sequence: int):
        self.tokens, self.capacity, self.sequence = tokens, capacity, first_sequence
        self.parts: list[tuple[object, int, int, bytes]] = []  # id, tokens of the document, start, ids
        self.size = 0

    def add(self, doc_id: object, text: bytes) -> None:
        ids = self.tokens.encode(text) + END_ID.to_bytes(4, "little")
        self.parts.append((doc_id, len(ids) // 4, 0, ids))
        self.size += len(ids) // 4

    def candidates(self) -> tuple[list[int], list[int]]:
        """Places where a window may end, with their penalties."""
        ids = np.frombuffer(b"".join(p[3] for p in self.parts), "<u4")
        ends = np.cumsum([len(p[3]) // 4 for p in self.parts])
        penalty = np.full(len(ids) + 1, -1, np.int64)
        penalty[1:][self.tokens.ends_sentence[ids]] = SENTENCE_PENALTY
        penalty[ends - 1] = -1  # not just before a document's last id
        penalty[ends] = 0
        penalty[0] = -1
        places = np.flatnonzero(penalty >= 0)
        gaps = np.diff(places, prepend=0)
        step = self.capacity // 8 or 1
        for place, gap in zip(places[gaps > self.capacity].tolist(), gaps[gaps > self.capacity].tolist()):
            penalty[place - gap + step : place : step] = INSIDE_PENALTY
        places = np.flatnonzero(penalty >= 0)
        return places.tolist(), penalty[places].tolist()

    def sequences(self, last: bool) -> Iterator[tuple]:
        """Pieces of all windows; the last window waits for more unless this is the ``last`` call."""
        if not self.parts:
            return
        cuts = choose_cuts(*self.candidates(), self.capacity)
        parts, start = deque(self.parts), 0
        for end in cuts if last else cuts[:-1]:
            offset = 0
            while offset < end - start:
                doc_id, total, first, ids = parts.popleft()
                length = min(len(ids) // 4, end - start - offset)
                piece = ids[: 4 * length]
                yield doc_id, first, length, zlib.crc32(piece), total, self.sequence, offset
                if len(piece) < len(ids):
                    parts.appendleft((doc_id, total, first + length, ids[4 * length :]))
                offset += length
            start = end
            self.sequence += 1
        self.parts = list(parts)
        self.size = sum(len(p[3]) // 4 for p in self.parts)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    ``start`` and ``length`` locate the piece in its document's ids, which end
    with ``END_ID``; ``offset`` locates it in its sequence; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers. Only the last sequence
    of a partition can be much shorter than the rest. Null and empty texts are
    the closing id alone; repeated rows are packed as often as they occur.
    ``tokenizer_path`` must be readable on every executor.
    """
    selected = docs.select(id_col, "text")
    kind = selected.schema[id_col].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_path)
        stream = _Stream(tokens, capacity, TaskContext.get().partitionId() << 33)
        id_type = None

        def flushed(last: bool) -> Iterator[pa.RecordBatch]:
            rows = list(stream.sequences(last))
            if rows:
                ids, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, id_type), *(pa.array(c, pa.int64()) for c in numbers)], [id_col, *names]
                )

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                stream.add(doc_id, text)
                tokens.trim()
                if stream.size > BLOCK_TOKENS:
                    yield from flushed(last=False)
        yield from flushed(last=True)

    return selected.mapInArrow(packed, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names))
