"""Helpers for merging by key: deduplication, prefiltering of stored rows and surrogate id assignment."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from newsdrift.limits import MAX_BROADCAST_KEYS
from newsdrift.schemas import CHANGE_TYPE_COLUMN, DELETED, INSERTED, UNCHANGED, UPDATED
from newsdrift.session import get_shuffle_partitions

_ID_LANES_PER_PARTITION = 16
# Bloom filter sizing: the maximum number of 64-bit words, and the number of bits each key sets in a single word.
_FILTER_WORDS, _BITS_PER_KEY = 2**19, 3


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key. Each task shuffles one row per key, regardless of skew."""
    return _one_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest `order_by` per key."""
    return _one_per_key(df, key, order_by, max_by)


def prefilter_by_batch_keys(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter `stored` to a superset of the rows that share a key with the batch.

    For a batch of up to `max_keys` rows, nearly all non-matching rows are dropped during the scan, so the downstream
    join does not shuffle the whole table. The keys are aggregated into a bounded-size Bloom filter, and only the
    filter is broadcast. For larger batches, `stored` is returned unchanged.
    """
    if batch.count() > max_keys:
        return stored
    key_hash = xxhash64(*key)
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return stored.join(broadcast(bloom_filter), may_match, "left_semi")


def with_ids(
    df: DataFrame, stored: DataFrame, key: Sequence[str], known_id: str | None = None
) -> DataFrame:
    """Add `id` to rows with unique keys, using `known_id` where present and otherwise an id above all stored ids.

    Keys are hashed into n buckets that are numbered in parallel, each taking every n-th id. This avoids a
    global sort, leaves few gaps, and is deterministic across task retries.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession) * _ID_LANES_PER_PARTITION
    bucket = pmod(xxhash64(*key), lit(n_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    max_id = stored.agg(coalesce(F.max("id"), lit(0))).scalar()
    new_id = max_id + col("_number")
    numbered = df.withColumn("_number", row_index * n_buckets + bucket + 1)
    return numbered.withColumn(
        "id", coalesce(known_id, new_id) if known_id else new_id
    ).drop("_number")


def diff_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the source rows and deleted keys, each with the `_change` needed to make `target` match `source`.

    Rows may share a key only if they are exact duplicates.
    """
    return (
        source.withColumn("_new", struct(*compare_columns))
        .join(
            target.select(*key, struct(*compare_columns).alias("_old")).distinct(),
            list(key),
            "full",
        )
        .select(
            *source.columns,
            classify_change(col("_old"), col("_new")).alias(CHANGE_TYPE_COLUMN)
        )
    )


def classify_change(old: Column, new: Column) -> Column:
    """Classify a row as inserted, deleted, updated or unchanged. A null struct means the row is absent."""
    return (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(new != old, UPDATED)
        .otherwise(UNCHANGED)
    )


def _one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(values, order_by).alias("_winner"))
        .select(*key, "_winner.*")
    )
