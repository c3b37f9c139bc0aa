"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring. A document is hashed onto the ring by its text and assigned to the next
node clockwise whose shard has spare capacity. This guarantees balanced shards, and few documents are reassigned when
the corpus or the number of shards changes.

Documents between two adjacent nodes share a probe sequence, so only the row count per arc is collected to the driver
to resolve overflow.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from newsdrift.llm.frames import row_number_in_group, with_group_totals
from newsdrift.scratch import materialize

# Small enough that ring positions are exactly representable as doubles.
_POSITION_BITS = 48
# Duplicates stay adjacent in their queue up to this count; larger groups are salted to spread them across tasks.
_MAX_ADJACENT_COPIES = 1024
_SHARD_RANGE_SCHEMA = pa.schema(
    {
        "queue": pa.int32(),
        "first_rank": pa.int64(),
        "end_rank": pa.int64(),
        "shard": pa.int32(),
    }
)


@dataclass(frozen=True)
class HashRing:
    """Hash ring of `shards` with `virtual_nodes` each. A shard may exceed the average load by the fraction `slack`.

    With no slack, shard row counts differ by at most one. Adding slack reduces overflow and reassignment.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                f"Expected at least one shard and one virtual node, and no negative slack: {self}"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return the (position, shard) of each virtual node in clockwise order. A node's position never changes."""
        names = (
            (shard, f"{shard}/{node}")
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        shard_by_digest = {
            hashlib.sha256(name.encode()).digest()[: _POSITION_BITS // 8]: shard
            for shard, name in names
        }
        return sorted(
            (int.from_bytes(digest), shard) for digest, shard in shard_by_digest.items()
        )

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's row capacity, given `n_rows` rows in total."""
        if self.slack:
            return [math.ceil(n_rows * (1 + self.slack) / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "text") -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard: 0, 1, 2, ... in a pseudorandom order based on `doc_id`.

    The `key` column determines a row's ring position; a digest works as well as the text and is cheaper to shuffle.
    Rows with duplicate keys, including null, are assigned first, so they stay co-located unless they alone exceed a
    shard's capacity. Even then, a full shard splits only one small group. Every row gets a unique slot, including
    duplicate rows and rows with a null id. Other columns are preserved, but existing `shard` and `slot` columns are
    replaced. Empty input returns no rows.
    """
    nodes, df = ring.nodes(), df.drop("shard", "slot")
    hashed = materialize(
        df.select("doc_id", xxhash64(key).alias("hash"), struct("*").alias("row"))
    )
    grouped = with_group_totals(hashed, "hash", "doc_id", count("*").alias("copies"))
    positioned = grouped.withColumn(
        "position", shiftrightunsigned("hash", 64 - _POSITION_BITS)
    )
    splits = [-math.inf, *(position for position, _ in nodes), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="position", outputCol="arc"
    ).transform(positioned)
    queue_id = col("arc").cast("int") % len(nodes) + (col("copies") == 1).cast(
        "int"
    ) * len(nodes)
    group_key = when(col("copies") <= _MAX_ADJACENT_COPIES, col("hash")).otherwise(
        xxhash64("hash", "doc_id")
    )
    queued = materialize(
        bucketed.select(
            "doc_id", "row", queue_id.alias("queue"), group_key.alias("party")
        )
    )

    # The range table is small: there are two queues per node, and a queue is split only when a shard reaches capacity.
    shard_ranges = pa.Table.from_pylist(
        list(
            _allocate_shard_ranges(
                ring, dict(queued.groupBy("queue").count().collect())
            )
        ),
        _SHARD_RANGE_SCHEMA,
    )
    ranked = row_number_in_group(queued, "queue", ["doc_id"], "rank", party="party")
    assigned = ranked.join(
        broadcast(df.sparkSession.createDataFrame(shard_ranges)), "queue"
    )
    assigned = materialize(
        assigned.filter("first_rank <= rank AND rank < end_rank").select(
            "doc_id", "row", "shard"
        )
    )
    return row_number_in_group(assigned, "shard", ["doc_id"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard (`shard=N`), each row once with all columns.

    The path must not already exist. Reading a shard's files in name order yields its rows in slot order.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _allocate_shard_ranges(
    ring: HashRing, queue_sizes: Mapping[int, int]
) -> Iterator[dict[str, int]]:
    """Probe clockwise from each queue's node and yield the range of row ranks assigned to each shard."""
    node_shards = [shard for _, shard in ring.nodes()]
    remaining_capacity = ring.capacities(sum(queue_sizes.values()))
    node = 0
    for queue_id, n_rows in sorted(queue_sizes.items()):
        # Nodes skipped by the previous queue are still full.
        n_assigned, node = 0, max(node, queue_id)
        while n_assigned < n_rows:
            shard = node_shards[node % len(node_shards)]
            if range_size := min(remaining_capacity[shard], n_rows - n_assigned):
                yield {
                    "queue": queue_id,
                    "first_rank": n_assigned,
                    "end_rank": n_assigned + range_size,
                    "shard": shard,
                }
                remaining_capacity[shard] -= range_size
                n_assigned += range_size
            else:
                node += 1
