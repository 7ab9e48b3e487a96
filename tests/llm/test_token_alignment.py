"""Aligned tokens against whole encodings compared byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stellate.llm.perfect_hash import PerfectHash
from stellate.llm.token_alignment import Aligner, ByteTokens, align_tokenizers, piece_tokens
from tests.llm.corpus_rows import ODD_TEXTS, documents

TEXTS = [
    *ODD_TEXTS,
    (20, "The cat's  2nd naïve café,\n\n said 'we'll see' to 漢字 "),
    (21, "a token <|endoftext|> and <s> as plain text <0x0A>"),
    (22, "a piece's own space ▁ cannot be told from a space"),
    (23, " " * 12_000 + "far"),
    (24, "The cat's tail"),
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def align_whole(paths):
    """Sizes, groups as text and linked pairs of a whole text, or None if its bytes aren't kept."""
    whole = Tokenizer.from_file(paths[0])
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    spelled = ByteTokens(paths[0]).bytes, piece_tokens(pieces)

    def align(text: str | None):
        if not text:
            return None
        spans = []
        for ids, tokens in zip((whole.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)), spelled):
            if b"".join(tokens[i] for i in ids) != f" {text}".encode():
                return None
            ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        a, b = spans
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        part = lambda side, lo, hi: ",".join(str(i) for s, e, i in side if lo <= s and e <= hi)
        groups = [f"{part(a, lo, hi)}|{part(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)]
        links, first = [], 0
        for s, e, i in a:
            while b[first][1] <= s:
                first += 1
            k = first
            while k < len(b) and b[k][0] < e:
                links.append((i, b[k][2]))
                k += 1
        return len(a), len(b), len(groups), links, ";".join(groups)

    return align


@pytest.mark.parametrize("block_pairs", [8_000_000, 20])
def test_totals_match_whole_encodings(spark, paths, align_whole, block_pairs):
    texts = [(i, t) for i, t in TEXTS if len(t or "") < 20_000]
    aligned = [(i, align_whole(t)) for i, t in texts]
    counts = Counter(link for _, found in aligned if found for link in found[3])
    highest: Counter = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [
        (i, *x[:3], len(x[3]), sum(counts[k] == highest[k[1]] for k in x[3]), sum(counts[k] for k in x[3]))
        + (hashlib.sha256(x[4].encode()).hexdigest(),)
        if x
        else (i, 0, 0, 0, 0, 0, 0, "")
        for i, x in aligned
    ]
    found = align_tokenizers(documents(spark, texts), *paths, block_pairs=block_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_units_are_cut_as_in_the_whole_text(paths, align_whole):
    aligner, draw = Aligner(*paths), random.Random(3)
    parts = [*"aabcdeE  \n\t\r.,'\"12é漢　\xa0 \x1c​▁<|>/s", "the", "'ll", " of ", "<s>", "    ", "\n\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        units, whole = aligner.units([text])[0], align_whole(text)
        if whole is None:
            assert not aligner.intact[units].all(), text
        else:
            assert aligner.sizes[units].sum(axis=0).tolist() == [*whole[:3], len(whole[3])], text
            assert ";".join(aligner.groups[u] for u in units) == whole[4], text


def test_an_empty_table_stays_empty(spark, paths):
    assert align_tokenizers(documents(spark, []), *paths).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_gives_each_key_its_own_place(size):
    keys = np.random.default_rng(size).permutation(size * 7)[:size].astype(np.int64)
    places = PerfectHash(keys)(keys)
    assert sorted(places.tolist()) == list(range(size))
