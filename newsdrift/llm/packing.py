"""Bin-pack document chunks into training sequences, without splitting any chunk.

Only the histogram of chunk lengths is collected to the driver. The plan built from it (see `packing_plan`) assigns
a position to the n-th chunk of each length, and is applied with a single broadcast join. The corpus is packed
globally, and the result does not depend on how it is partitioned.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from newsdrift.llm.frames import row_number_in_group
from newsdrift.llm.packing_plan import PackingPattern, plan_sequences
from newsdrift.scratch import materialize

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)
_RUN_SCHEMA = pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))


def place_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `tokenize_and_chunk` a zero-based `sequence_id` and an `offset` within that sequence.

    Reads `doc_id`, `piece` and `length`. Other columns pass through, but an existing `sequence_id` or `offset` is
    replaced. Every row gets its own position, including duplicates and null ids; empty input gives no sequences.
    Raises ValueError if a length is not between 1 and the capacity.
    """
    chunks = chunks.drop("sequence_id", "offset")
    rows = materialize(
        chunks.select(
            "doc_id", "piece", col("length").cast("long"), struct("*").alias("row")
        )
    )
    counts = dict(rows.groupBy("length").count().collect())
    # The plan is small: a few patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    runs = pa.Table.from_pylist(
        list(_iter_runs(plan_sequences(counts, capacity))), _RUN_SCHEMA
    )
    ranked = row_number_in_group(rows, "length", ["doc_id", "piece"], "rank")
    joined = ranked.join(broadcast(rows.sparkSession.createDataFrame(runs)), "length")
    return joined.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`: its concatenated `ids`, `length`, and `pieces` (`doc_id` and `offset`).

    All chunks are included, even those with a null id. Other columns are ignored, and empty input returns no rows.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placed_chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _iter_runs(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks assigned to each length of each pattern, with `each` chunks per sequence."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            yield dict(
                zip(
                    _RUN_COLUMNS,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        first_sequence,
                        offset,
                        per_sequence,
                    ),
                )
            )
            offset += per_sequence * length
        first_sequence += pattern.sequences
