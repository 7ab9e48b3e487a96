"""Language identification by known words, backing off to character n-grams.

A word seen in training adds its log frequency in each language. An unseen word
is looked up by its longest character n-grams of which any is known, from five
characters down to one, and adds their mean log frequency instead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stellate.llm.text import LETTER_BYTES, hashed_share, utf8, written

UNDETERMINED = "und"
LONGEST_GRAM = 5
SMOOTHING = 0.1  # count given to a word or n-gram that a language never showed
CACHED_WORDS = 400_000  # unseen words whose back-off is remembered per task
WORDS_AT_ONCE = 50_000
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, token, n) for the words of each batch."""
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            counts.update((lang, w) for w in text.translate(LETTER_BYTES).split())
        if counts:
            langs, words = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
                ["lang", "token", "n"],
            )


def count_grams(words: DataFrame) -> DataFrame:
    """(lang, token, n) for the character n-grams of counted words, each word marked at both ends."""
    marked = words.select("lang", "n", F.concat(F.lit("<"), "token", F.lit(">")).alias("w"))
    sized = marked.select("lang", "n", "w", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length("w")))).alias("size"))
    starts = F.sequence(F.lit(1), F.length("w") - F.col("size") + 1)
    cut = sized.select("lang", "n", "w", "size", F.explode(starts).alias("start"))
    return cut.groupBy("lang", F.substring("w", F.col("start"), F.col("size")).alias("token")).agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies per language of known words and character n-grams.

    ``words`` and ``grams`` have a column ``token``, then one of counts for each
    language. Tokens stay in compact columns until a task looks them up.
    """

    def __init__(self, languages: list[str], words: pa.Table, grams: pa.Table):
        self.languages = languages
        self.tokens = [t["token"].combine_chunks() for t in (words, grams)]
        self.scores = np.vstack([self._frequencies(t) for t in (words, grams)])

    def _frequencies(self, counts: pa.Table) -> np.ndarray:
        table = np.full((len(counts), len(self.languages)), SMOOTHING, np.float32)
        for i in range(len(self.languages)):
            table[:, i] += counts.column(i + 1).to_numpy()
        return np.log(table / table.sum(axis=0, dtype=np.float64)).astype(np.float32)

    @cached_property
    def words(self) -> dict[bytes, int]:
        return {t: row for row, t in enumerate(self.tokens[0].cast(pa.binary()).to_pylist())}

    @cached_property
    def grams(self) -> dict[str, int]:
        return {t: row for row, t in enumerate(self.tokens[1].to_pylist(), len(self.tokens[0]))}

    def back_off(self, words: list[bytes]) -> np.ndarray:
        """Scores of words that training never showed; zero if not even a character is known."""
        found, sizes = [], []
        for word in words:
            marked, known = f"<{word.decode('utf-8', 'replace')}>", []
            for n in range(LONGEST_GRAM, 0, -1):
                spots = range(len(marked) - n + 1)
                if known := [row for i in spots if (row := self.grams.get(marked[i : i + n])) is not None]:
                    break
            found += known
            sizes.append(len(known))
        count = np.array(sizes)
        out = np.zeros((len(words), len(self.languages)), np.float32)
        filled = np.flatnonzero(count)
        if len(filled):
            starts = np.cumsum(count[filled]) - count[filled]
            out[filled] = np.add.reduceat(self.scores[found], starts, axis=0) / count[filled, None]
        return out


class _WordRows(dict):
    """Word -> row of ``scores``; an unseen word gets a row when first met and its score in ``settle``."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model, self.unseen, self.settled = model, [], len(model.scores)
        self.scores = np.vstack([model.scores, np.zeros((CACHED_WORDS, len(model.languages)), np.float32)])

    def __missing__(self, word: bytes) -> int:
        row = self[word] = self.settled + len(self.unseen)
        self.unseen.append(word)
        return row

    def settle(self) -> None:
        if self.unseen:
            end = self.settled + len(self.unseen)
            self.scores[self.settled : end] = self.model.back_off(self.unseen)
            self.settled, self.unseen = end, []

    def full(self) -> bool:
        return self.settled + WORDS_AT_ONCE > len(self.scores)


def fit(
    docs: DataFrame,
    trainable: Column,
    docs_per_language: int = 1000,
    id_col: str = "doc_id",
) -> LanguageModel:
    """Learn from the ``trainable`` rows with a language and a text.

    About ``docs_per_language`` documents a language are read, drawn by a hash
    of their id, which bounds the model at any corpus size. All their words and
    n-grams are kept, with their counts in every language.
    """
    usable = docs.where(trainable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(found)
    if not languages:
        nothing = pa.table({"token": pa.array([], pa.string())})
        return LanguageModel([], nothing, nothing)
    drawn = F.lit(False)
    for lang, n in found.items():
        drawn |= (F.col("lang") == lang) & hashed_share(F.col(id_col), min(1.0, docs_per_language / n))
    words = (
        usable.where(drawn)
        .select("lang", "text")
        .mapInArrow(_count_words, "lang string, token string, n long")
        .groupBy("lang", "token")
        .agg(F.sum("n").alias("n"))
    )
    words = written(words, "language-words")

    def by_language(counts: DataFrame) -> pa.Table:
        """A row per token, so that it reaches the driver once."""
        columns = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(str(i)) for i, lang in enumerate(languages)]
        return counts.groupBy("token").agg(*columns).toArrow()

    return LanguageModel(languages, by_language(words), by_language(count_grams(words)))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Language of every whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among the learned ones. A null
    text and a text without any letter give ``und`` with score 0, and so does
    every text when nothing was learned. Letters that no training text showed
    leave all languages equally likely. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows = _WordRows(model)
        for batch in batches:
            langs, scores = [], []
            for text in utf8(batch.column(1)):
                if not model.languages or not has_letter(text):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                words = text.translate(LETTER_BYTES).split()
                for start in range(0, len(words), WORDS_AT_ONCE):
                    if rows.full():
                        rows = _WordRows(model)
                    part = words[start : start + WORDS_AT_ONCE]
                    found = np.fromiter(map(rows.__getitem__, part), np.int64, len(part))
                    rows.settle()
                    total += rows.scores[found].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1.0 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [id_col, "lang_pred", "score"],
            )

    selected = docs.select(id_col, "text")
    kind = selected.schema[id_col].dataType.simpleString()
    return selected.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
