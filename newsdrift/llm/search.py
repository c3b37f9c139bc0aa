"""Exact top-k search over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cannot skew either.
The trees are not shuffled: each query block is broadcast, and a task reuses each query's k-th best score as a
pruning threshold from one tree to the next. Shards are searched in rounds of increasing size. The thresholds are
merged after each round, so that later trees prune against them and return only candidates that can reach the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType

from newsdrift.llm.frames import deduplicate_by_key
from newsdrift.llm.kd_tree import METRICS, KDTree, Metric
from newsdrift.scratch import materialize

# Queries are broadcast in blocks of about this size.
BLOCK_BYTES = 16 * 2**20

_WAVE_GROWTH = 16
_BYTES_PER_NUMBER = 8
_INT64_RANGE = range(-(2**63), 2**63)
_HIT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflows": pa.bool_(),
    }
)
_HIT_SCHEMA = "query_id long, vec_id long, score long, overflows boolean"


@dataclass(frozen=True)
class TreeIndex:
    """Sharded KD-tree index. `trees` has one row per non-empty shard, out of `shards` in total."""

    trees: DataFrame
    shards: int
    metric: str


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each finite component to `floor(scale * x)` and all others to null.

    Results are doubles because they may overflow a long. Raises an error if a product overflows a double.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return (
            when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double"))
            .when(F.abs(scaled) < math.inf, scaled)
            .when(
                F.abs(component) < math.inf,
                raise_error(f"A component times {scale} exceeds a double"),
            )
        )

    return transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    metric: str = "inner_product",
    shard_rows: int = 8192,
    leaf_size: int = 256,
) -> TreeIndex:
    """Build an index over rows of `vec_id` and integer `vector`, for the "inner_product" or "euclidean" metric.

    Floating-point components are floored and may have any finite magnitude. Rows with a null id, a null vector, or
    a null or non-finite component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored, and empty input produces an index that returns no results.
    """
    if metric not in METRICS or leaf_size < 2:
        raise ValueError(
            f"Expected one of the metrics {', '.join(METRICS)} and leaves of at least 2 vectors"
        )

    def build_shard_tree(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        tree = KDTree.build(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["vector"].combine_chunks()),
            leaf_size,
        )
        return pa.table(
            {
                "shard": [key[0].as_py()],
                **{name: [array.ravel()] for name, array in tree._asdict().items()},
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)
    sharded = valid_vectors.withColumn("shard", _hash_bucket(n_shards))
    vector_type = valid_vectors.schema["vector"].dataType.simpleString()
    schema = f"shard long, ids array<long>, edges array<long>, points {vector_type}, lows {vector_type}, highs {vector_type}"
    return TreeIndex(
        materialize(sharded.groupBy("shard").applyInArrow(build_shard_tree, schema)),
        n_shards,
        metric,
    )


def top_k(
    index: TreeIndex, queries: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the top `k` vectors per query, or all if there are fewer, as `query_id`, `rank`, `vec_id` and `score`.

    Queries follow the schema and validation rules of `build_index`. The vector with the query's own id is excluded.
    The score is the inner product or the negated squared distance. Ranks start at 1, and ties go to the smaller id.
    Scores are exact for vectors of any length; OverflowError is raised if a returned score overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_filter_valid_vectors(queries))
    n_values = queries.agg(zeroifnull(F.sum(size("vector") + 1))).first()[0]
    n_blocks = math.ceil(n_values * _BYTES_PER_NUMBER / block_bytes)
    empty_hits = _keep_top_k(
        queries.sparkSession.createDataFrame([], _HIT_SCHEMA).limit(0), k
    )
    block_hits = (
        _search_block(
            index, queries.filter(_hash_bucket(n_blocks) == i).toArrow(), empty_hits, k
        )
        for i in range(n_blocks)
    )
    top_hits = reduce(DataFrame.union, block_hits, empty_hits)
    if overflow := top_hits.filter("overflows").first():
        raise OverflowError(
            f"The score of vector {overflow.vec_id} for query {overflow.query_id} exceeds a long"
        )
    return top_hits.drop("overflows")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_floating = isinstance(
        vectors.schema["vector"].dataType.elementType, DoubleType | FloatType
    )
    vector = col("vector").cast("array<double>" if is_floating else "array<long>")
    deduplicated = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), vector), "vec_id", "vector"
    )
    return deduplicated.filter(
        forall("vector", lambda component: F.abs(component.cast("double")) < math.inf)
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return hits.select("query_id", rank, "vec_id", "score", "overflows").filter(
        col("rank") <= k
    )


def _search_block(
    index: TreeIndex, queries: pa.Table, top_hits: DataFrame, k: int
) -> DataFrame:
    sc = index.trees.sparkSession.sparkContext
    block, n_searched = sc.broadcast(queries), 0
    while len(queries) and n_searched < index.shards:
        shard_range = range(
            n_searched, min(n_searched * _WAVE_GROWTH + 1, index.shards)
        )
        min_scores = dict(
            top_hits.filter(col("rank") == k).select("query_id", "score").collect()
        )
        trees = index.trees.filter(
            col("shard").between(shard_range.start, shard_range.stop - 1)
        )
        hits = trees.mapInArrow(
            partial(_search_trees, block, min_scores, k, METRICS[index.metric]),
            _HIT_SCHEMA,
        )
        top_hits = materialize(_keep_top_k(hits.union(top_hits.drop("rank")), k))
        n_searched = shard_range.stop
    block.unpersist()
    return top_hits


def _search_trees(
    block: Broadcast,
    floors: dict[int, int],
    k: int,
    metric: Metric,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search a partition's trees for a block of queries and yield each query's top k hits across those trees."""
    queries = _to_matrix(block.value["vector"].combine_chunks())
    hits_by_query = {query_id: [] for query_id in block.value["vec_id"].to_pylist()}
    for tree_row in (row for batch in batches for row in batch.to_struct_array()):
        tree, vectors = _align_tree_and_queries(tree_row, queries)
        for (query_id, top_hits), vector in zip(hits_by_query.items(), vectors):
            min_score = (
                top_hits[-1][1]
                if len(top_hits) == k
                else floors.get(query_id, -math.inf)
            )
            top_hits += tree.search(vector, k, min_score, query_id, metric)
            top_hits[:] = sorted(top_hits, key=lambda hit: (-hit[1], hit[0]))[:k]
    hits = [
        (
            query_id,
            vec_id,
            min(max(score, _INT64_RANGE[0]), _INT64_RANGE[-1]),
            score not in _INT64_RANGE,
        )
        for query_id, top_hits in hits_by_query.items()
        for vec_id, score in top_hits
    ]
    if hits:
        yield pa.record_batch(list(zip(*hits)), schema=_HIT_ARROW_SCHEMA)


def _align_tree_and_queries(
    tree_row: pa.StructScalar, queries: np.ndarray
) -> tuple[KDTree, np.ndarray]:
    """Pad a stored tree and the queries to the same dimension and cast them to a dtype that keeps scores exact."""
    ids, edges, *flat_arrays = (
        tree_row[name].values.to_numpy() for name in KDTree._fields
    )
    matrices = [
        queries,
        *(array.reshape(-1, len(flat_arrays[0]) // len(ids)) for array in flat_arrays),
    ]
    n_dims = max(matrix.shape[1] for matrix in matrices)
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    # Doubles are fast, and exact as long as no sum exceeds 2**53. Otherwise fall back to Python integers.
    cast_exact = (
        partial(np.asarray, dtype=np.float64)
        if 4 * n_dims * max_abs**2 < 2**53
        else np.frompyfunc(int, 1, 1)
    )
    vectors, *tree_arrays = (
        cast_exact(np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])]))
        for matrix in matrices
    )
    return KDTree(ids, edges, *tree_arrays), vectors


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components // 1
    return matrix
