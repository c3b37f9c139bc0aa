"""Broadcast and join strategies for matching texts against a dictionary.

A dictionary within the size limits is broadcast, so each task searches its own texts without a shuffle.
A larger one stays a DataFrame and is joined with the tokenized texts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from newsdrift import limits

# Candidate key columns in priority order. The first one present identifies the article, and therefore its text.
_ARTICLE_KEYS = ("article_id", "id", "url")
_N_SALTS = 32


def is_broadcastable(dictionary: DataFrame) -> bool:
    """Return whether the dictionary is within the row count and byte size limits for broadcasting."""
    n_bytes = F.sum(octet_length(struct("*").cast("string")))
    within_limits = (count("*") <= limits.MAX_DICTIONARY_ENTRIES) & (
        zeroifnull(n_bytes) <= limits.MAX_DICTIONARY_BYTES
    )
    return dictionary.agg(within_limits).first()[0]


def join_dictionary(df: DataFrame, dictionary: DataFrame, join_key: str) -> DataFrame:
    """Inner join on a skewed key, using a salted join if the dictionary is too large to broadcast."""
    if is_broadcastable(dictionary):
        return df.join(broadcast(dictionary), join_key)
    replicated_dictionary = dictionary.withColumn(
        "_salt", explode(lit(list(range(_N_SALTS))))
    )
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(_N_SALTS)))
    return salted.join(replicated_dictionary, [join_key, "_salt"]).drop("_salt")


def collect_if_broadcastable(dictionary: DataFrame) -> pa.StructArray | None:
    """Collect the dictionary's rows in ascending order, or return None if it is too large to broadcast."""
    if not is_broadcastable(dictionary):
        return None
    entries = dictionary.toArrow()
    entries = entries.sort_by(
        [
            (field.name, "ascending")
            for field in entries.schema
            if not field.type.num_fields
        ]
    )
    return pa.StructArray.from_arrays(
        [column.combine_chunks() for column in entries.columns], entries.column_names
    )


def checksum(dictionary: DataFrame) -> int | None:
    """Compute an order-independent checksum of the dictionary's distinct rows."""
    return dictionary.distinct().agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]


def attach_joined_hits(
    df: DataFrame,
    output_col: str,
    text: Column,
    find_hits: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a sorted array of each text's hits as `output_col`.

    `find_hits` maps `(key, text)` rows to `(key, hit)` rows. The join key is the article key, which is never null
    or skewed. Only the hits are shuffled, not the texts.
    """
    join_key = next(column for column in _ARTICLE_KEYS if column in df.columns)
    hits = find_hits(df.select(col(join_key).alias("key"), text.alias("text")))
    hits = (
        hits.groupBy("key")
        .agg(sort_array(collect_set("hit")))
        .toDF(join_key, output_col)
    )
    return df.join(hits, join_key, "left").select(
        *df.columns, coalesce(output_col, array()).alias(output_col)
    )
