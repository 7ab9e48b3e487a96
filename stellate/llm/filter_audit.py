"""How quality filters overlap, over every order in which they can be applied.

Each document fails some of the filters: its failure mask. In a given order it
is removed by the failed filter that comes first, so with ``mask[f]`` zero for a
failed filter and infinite for a passed one, and ``position[f, order]`` the place
of a filter in an order, its removal step is the minimum over f of mask plus
position: a min-plus matrix product. The counts of documents per mask, scattered
by that step, give what each filter removes and what others had removed before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType

from stellate.llm.text import utf8

TEXT_FILTERS = "ABCD"  # judged by a text alone
FILTERS = TEXT_FILTERS + "E"  # E: a copy of another document
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKUP = b"#$%&*|"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
ROW = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def failed_text_filters(text: bytes) -> int:
    """Bit i is set if the text fails the i-th of ``TEXT_FILTERS``.

    A: under 100 words. B: fewer than 80 distinct words in 100. C: more than 10
    capitals in 100 characters. D: a markup character.
    """
    words = text.split()
    characters = len(text) - len(text.translate(None, bytes(b for b in range(256) if b & 0xC0 != 0x80)))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * characters,
        len(text.translate(None, _MARKUP)) < len(text),
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


@F.arrow_udf(IntegerType())
def _text_mask(texts: pa.Array) -> pa.Array:
    return pa.array([failed_text_filters(t) for t in utf8(texts)], pa.int32())


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` and the number of documents, good and toxic ones for each mask.

    ``part`` is the language, or empty. A document is a copy if a smaller id has
    the same text anywhere in the table. Documents are first counted per text,
    so a text that very many share is a few rows when its smallest id is sought.
    Rows without an id are no copies and have no label; a label given twice
    counts once.
    """
    # Rows without an id are spread by their text, since none of them finds a label.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0))
    rows = docs.select(
        "doc_id",
        spread.alias("spread"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"),
        _text_mask("text").alias("mask"),
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id", F.lit(0).cast("long").alias("spread"))
    marks = marks.agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    kind = ["content", "part", "mask", "good", "toxic"]
    rows = rows.join(marks, ["doc_id", "spread"], "left").fillna(0, ["good", "toxic"])
    per_id = rows.groupBy("doc_id", "spread", *kind).count()
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count")))
    per_text = per_id.groupBy(*kind).agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count"))).alias("unnamed"), least.alias("least")
    )
    # A text has few rows left here: one per part and labels.
    first = F.min("least.doc_id").over(Window.partitionBy("content"))
    each = per_text.withColumn("first", first)
    originals = F.coalesce("unnamed", F.lit(0)) + F.when(F.col("least.doc_id") == F.col("first"), F.col("least.count")).otherwise(0)
    copy = 1 << len(TEXT_FILTERS)
    split = F.explode(
        F.array(
            F.struct(F.col("mask"), originals.alias("n")),
            F.struct((F.col("mask") + copy).alias("mask"), (F.col("rows") - originals).alias("n")),
        )
    )
    each = each.select("part", "good", "toxic", split.alias("s")).select("part", "good", "toxic", "s.*")
    return each.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("n_good"), F.sum(F.col("n") * F.col("toxic")).alias("n_toxic")
    )


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: the step (from 0) that removes each mask in each order.

    ``failed`` is (masks, filters), ``positions`` (filters, orders). Masks that
    fail nothing get a step beyond the last.
    """
    n_filters = len(positions)
    cost = np.where(failed, 0, n_filters)
    return np.minimum((cost[:, :, None] + positions[None]).min(axis=1), n_filters)


def audit_part(masks: np.ndarray, weights: np.ndarray, filters: str) -> Iterator[tuple]:
    """(filter_order, step, *COUNTS) for every order and step over one part's masks.

    ``weights`` has a row per mask: documents, good ones and toxic ones.
    """
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1).T  # inverse permutations: where each filter stands
    failed = (masks[:, None] >> np.arange(n)) & 1 == 1
    steps = removal_steps(failed, positions)
    lost = np.zeros((3, len(orders), n + 1), np.int64)
    for kind in range(3):
        np.add.at(lost[kind], (np.arange(len(orders)), steps), weights[:, kind, None])
    removed, good, toxic = lost[:, :, :n]
    fails = (failed * weights[:, :1]).sum(axis=0)
    unique = (failed & (failed.sum(axis=1) == 1)[:, None]).T @ weights[:, 0]
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed)
    kept = weights[:, 0].sum() - removed.cumsum(axis=1)
    for i, order in enumerate(orders):
        name = "".join(filters[f] for f in order)
        for step, f in enumerate(order):
            gone = removed[i, step]
            yield (name, step + 1, kept[i, step], gone, fails[f] - gone, unique[f], good[i, step], toxic[i, step], shapley[f])


def audit_filters(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, zeros included.

    ``masks`` has one row per part and failure mask at most, so a part is at most
    2 ** len(filters) rows whatever the number of documents. ``kept`` counts the
    documents left after the step, ``removed`` those that it takes, ``redundant``
    those that fail its filter but were gone before, ``unique_fails`` those that
    fail this filter only, ``good_lost`` and ``toxic_lost`` the labelled ones
    among the removed, ``shapley`` what the filter removes summed over all orders.
    A table without documents has no parts, so no rows.
    """

    def audit(part: pa.Table) -> pa.Table:
        weights = np.stack([part[c].to_numpy() for c in ("n", "n_good", "n_toxic")], axis=1)
        rows = list(zip(*audit_part(part["mask"].to_numpy(), weights, filters)))
        columns = [pa.array([part["part"][0].as_py()] * len(rows[0])), pa.array(rows[0]), pa.array(rows[1], pa.int32())]
        return pa.table(columns + [pa.array(c, pa.int64()) for c in rows[2:]], ["part", "filter_order", "step", *COUNTS])

    return masks.groupBy("part").applyInArrow(audit, ROW)
