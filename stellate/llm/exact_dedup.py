"""Exact duplicates by naming text blocks.

Texts are cut into blocks of a fixed size. All blocks are sorted into integer
names, equal blocks sharing one. Adjacent names are then named in pairs, again
by sorting, until each text has a single name. Texts share a name exactly when
they are equal: names come from the order of contents, never from a hash alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from stellate.llm.text import written

BLOCK_BYTES = 8192


def one_spaced(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def blocks_of(text: Column, size: int) -> Column:
    """The text's UTF-8 bytes in pieces of ``size``; an empty text is one empty piece."""
    data = text.cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(data) - 1) / size).cast("int"))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def name_keys(rows: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Replace the columns ``keys`` by ``name``, the place of each combination among all in order.

    Distinct keys are combined before the shuffle, sorted over all partitions,
    numbered and stored, so a name depends on the data alone, however many
    partitions there are. The join back has stored tables on both sides; a key
    that very many rows share is split over several tasks.
    """
    distinct = rows.select(keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the partition
    placed = written(distinct.select(*keys, F.spark_partition_id().alias("part"), place.alias("place")), f"block-names-{level}")
    # One row for each partition: how many names come before its own.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = starts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    name = F.col("start") + F.col("place") + F.lit(level << 54)
    names = placed.join(F.broadcast(starts), "part").select(*keys, name.alias("name"))
    same = [rows[k].eqNullSafe(names[k]) for k in keys]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    return rows.join(names, on).select(*(rows[c] for c in rows.columns if c not in keys), names["name"])


def colliding_blocks(texts: DataFrame, size: int, fingerprint: Callable[[Column], Column]) -> dict[int, list[bytes]]:
    """Fingerprints that different blocks share, with these blocks in order.

    Every distinct block is compared here by its whole content. With 64-bit
    fingerprints the answer is a handful of blocks even among 10^11.
    """
    blocks = texts.select(F.explode(blocks_of(F.col("text"), size)).alias("block"))
    distinct = blocks.select(fingerprint(F.col("block")).alias("mark"), "block").distinct()
    shared = [r["mark"] for r in distinct.groupBy("mark").count().where("count > 1").collect()]
    if not shared:
        return {}
    found: dict[int, list[bytes]] = {}
    for r in distinct.where(F.col("mark").isin(shared)).collect():
        found.setdefault(r["mark"], []).append(bytes(r["block"]))
    return {mark: sorted(blocks) for mark, blocks in found.items()}


def identify_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """``row``, ``id_col``, ``text_sha256`` and ``identity`` of every document.

    ``identity`` is one integer per distinct text, white space being equal
    whatever its kind and length. Blocks are ordered by a fingerprint, then by
    content where different blocks share one, so sorting moves 8 bytes a block.
    """
    texts = docs.select(F.col(id_col), one_spaced(F.col("text")).alias("text"))
    twins = colliding_blocks(texts, block_bytes, fingerprint)

    def key(block: Column) -> Column:
        place = F.lit(0)
        for mark, blocks in twins.items():
            for i, content in enumerate(blocks[1:], 1):
                place = F.when((fingerprint(block) == mark) & (block == F.lit(content)), i).otherwise(place)
        return F.struct(fingerprint(block).alias("mark"), place.alias("twin"))

    marked = written(
        texts.select(
            id_col,
            F.monotonically_increasing_id().alias("row"),
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(blocks_of(F.col("text"), block_bytes), key).alias("keys"),
        ),
        "text-blocks",
    )
    most = marked.agg(F.max(F.size("keys"))).first()[0] or 1
    rows = marked.select("row", F.posexplode("keys").alias("place", "key")).select("row", "place", "key.*")
    named = name_keys(rows, ["mark", "twin"], 0)
    level, finished = 0, []
    length = marked.select("row", F.size("keys").alias("blocks"))
    if most > 1:
        named = written(named.join(length, "row"), "named-0")
        finished.append(named.where("blocks = 1").select("row", "name"))
        named = named.where("blocks > 1")
    while most > 1:
        level += 1
        pairs = named.groupBy("row", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
        )
        named = written(name_keys(pairs, ["left", "right"], level), f"named-{level}")
        alone = F.col("blocks") <= 2**level
        finished.append(named.where(alone).select("row", "name"))
        named = named.where(~alone)
        most = -(-most // 2)
    whole = named.select("row", "name") if not finished else finished[0]
    for part in finished[1:]:
        whole = whole.unionByName(part)
    return marked.drop("keys").join(whole.withColumnRenamed("name", "identity"), "row")


def group_duplicates(docs: DataFrame, id_col: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with its group of equal texts.

    ``keep_id`` is the smallest id in the group, ``kept`` marks the one row that
    stays, ``group_size`` counts the group's rows. Null texts count as empty, so
    they form one group with texts that are empty. Of rows that repeat an id and
    a text one is kept; a row without an id is kept only if its whole group has
    none.
    """
    rows = written(identify_texts(docs, id_col, block_bytes), "text-identities")
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col("row").alias("row"))
    groups = written(
        rows.groupBy("identity").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")),
        "duplicate-groups",
    )
    return rows.join(groups, "identity").select(
        id_col,
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
