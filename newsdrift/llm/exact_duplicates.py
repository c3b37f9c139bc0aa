"""Exact deduplication by a 128-bit content hash, confirmed byte by byte. Built-in functions only.

A first scan counts the hashes. Only texts whose hash occurs twice need a closer look, so a second scan keeps those
and groups them by hash and bytes. Each task sends on one copy of a text however many it holds, which makes a huge
group of copies as cheap as a pair. Texts that merely collide end up in groups of their own.

The second scan tells repeated hashes by a bitmap of at most 2**28 bits, the only thing that is broadcast. A full
bitmap lets more texts through to the comparison, and never changes the result.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    md5,
    min_by,
    pmod,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from newsdrift.llm.frames import salted_join
from newsdrift.scratch import materialize

Keep = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_BITMAP_WORDS = 2**22


def md5_bytes(content: Column) -> Column:
    """The 128 bits of MD5. Collisions can be forged, which does no harm since the bytes are compared as well."""
    return unhex(md5(content))


def find_duplicate_groups(
    docs: DataFrame,
    keep: Keep = "smallest",
    carry: Sequence[str] = (),
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """For each row of (`doc_id`, `text`): `doc_id`, `keep_id`, `group_size`, `kept` and the columns named in `carry`.

    Rows with the same bytes form a group, of which the smallest or largest id is kept. Null counts as the empty
    text, and texts of any length are compared whole. A repeated row counts each time and is reported each time. A
    row without an id counts too but is never `kept`; a group without any id has a null `keep_id`. Other columns are
    ignored, and an empty table gives no rows.
    """
    keeper = (F.max if _prefers_largest(keep) else F.min)("doc_id").alias("keep_id")
    texts = docs.select(
        "doc_id",
        _text_bytes().alias("content"),
        struct("doc_id", *carry).alias("carried"),
    )
    texts = texts.withColumn("hash", content_hash(col("content")))
    digests = materialize(texts.drop("content"))

    def compared(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hash", "content").agg(
            keeper, count("*").alias("group_size")
        )

    groups = compared(_prefilter_by_hash(texts, _duplicate_hashes(digests)))
    by_hash = groups.groupBy("hash").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        (count("*") > 1).alias("collides"),
    )
    by_hash = materialize(by_hash)
    placed = salted_join(digests, by_hash, "hash", "doc_id", "left").filter(
        "collides IS NOT TRUE"
    )

    collisions = by_hash.filter("collides").select("hash")
    if not collisions.isEmpty():
        suspects = _prefilter_by_hash(texts, collisions)
        identity = struct("hash", "content").alias("identity")
        variants = (
            compared(suspects)
            .join(collisions, "hash")
            .select(identity, "keep_id", "group_size")
        )
        told_apart = salted_join(
            suspects.select("doc_id", "carried", identity),
            variants,
            "identity",
            "doc_id",
        )
        placed = placed.unionByName(told_apart, allowMissingColumns=True)

    keep_id = coalesce("keep_id", "doc_id")
    return placed.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(keep_id == col("doc_id"), lit(False)).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """One row of each distinct text, with all its columns, whatever their names. Unique texts are not shuffled.

    Null counts as the empty text. A repeated row stays once, a row without an id stays only if no copy has one, and
    an empty table stays empty.
    """
    texts = docs.select(struct("*").alias("row"), _text_bytes().alias("content"))
    texts = texts.withColumn("hash", content_hash(col("content")))
    marked = _with_candidate_flag(texts, materialize(_duplicate_hashes(texts)))

    has_id = col("row.doc_id").isNotNull()
    pick, preferred = (max_by, has_id) if _prefers_largest(keep) else (min_by, ~has_id)
    winner = pick("row", struct(preferred, "row.doc_id")).alias("row")
    winners = marked.filter("marked").groupBy("hash", "content").agg(winner)
    return marked.filter(~col("marked")).select("row.*").union(winners.select("row.*"))


def _prefers_largest(keep: Keep) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return keep == "largest"


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _duplicate_hashes(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("hash")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .select("hash")
    )


def _prefilter_by_hash(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    return _with_candidate_flag(rows, hashes).filter("marked").drop("marked")


def _with_candidate_flag(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Add `marked`, which is true for every row with one of the hashes and for few others, without a shuffle."""
    draw = xxhash64("hash")
    place = {
        "word": pmod(shiftright(draw, 6), lit(_BITMAP_WORDS)),
        "bit": pmod(draw, lit(64)).cast("int"),
    }
    bitmap = (
        hashes.withColumns(place)
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    tested = rows.withColumns(place).join(broadcast(bitmap), "word", "left")
    return tested.select(
        *rows.columns, bit_get("bits", "bit").eqNullSafe(1).alias("marked")
    )
