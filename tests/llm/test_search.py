"""Tests for KD-tree vector search against a brute-force reference."""

import random
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from newsdrift.llm.kd_tree import METRICS, KDTree
from newsdrift.llm.queries import nearest_vectors
from newsdrift.llm.search import build_index, quantize, top_k
from newsdrift.schemas import DOUBLE, LONG, build_schema
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, write_rows

SCORE_FUNCTIONS = {
    "inner_product": lambda x, y: x * y,
    "euclidean": lambda x, y: -((x - y) ** 2),
}


def table(spark, vectors):
    return make_dataframe(
        spark,
        build_schema(vec_id=LONG, vector=ArrayType(LONG)),
        [{"vec_id": i, "vector": v} for i, v in vectors],
    )


def brute_force_top_k(
    vectors: dict, query_ids: list[int], k: int, metric: str = "inner_product"
) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return sum(
            SCORE_FUNCTIONS[metric](*pair)
            for pair in zip_longest(vectors[left_id], vectors[right_id], fillvalue=0)
        )

    ranked = {
        query_id: sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        for query_id in query_ids
    }
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, vec_id) in enumerate(ranked[query_id][:k], 1)
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_search_with_ties_matches_brute_force(spark, metric):
    rng = random.Random(11)
    vectors = {
        vec_id: [rng.randint(-4, 4) if vec_id % 3 else 2 for _ in range(3)]
        for vec_id in range(900)
    }
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, metric, shard_rows=40, leaf_size=4)
    neighbors_df = top_k(
        index, vectors_df.filter("vec_id % 20 = 0"), 7, block_bytes=500
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_top_k(
        vectors, list(range(0, 900, 20)), 7, metric
    )


def test_search_prunes_by_bounding_box_and_min_score():
    points = np.random.default_rng(12).integers(0, 1000, (4096, 2))
    batch_sizes = []
    tree = KDTree.build(np.arange(4096), points, leaf_size=16)
    base_metric = METRICS["euclidean"]
    spy_metric = base_metric._replace(
        scores=lambda rows, query: batch_sizes.append(len(rows))
        or base_metric.scores(rows, query)
    )
    assert (
        len(tree.search(points[0], 5, -(10**9), 0, spy_metric)) == 5
        and batch_sizes.count(16) < 8
    )
    batch_sizes.clear()
    assert tree.search(
        np.array([5000, 5000]), 5, -100, 0, spy_metric
    ) == [] and batch_sizes == [1]


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [3, -1],
        2: [],
        3: [1, 1, 5],
        4: [2**31 + 1, 7],
        5: [2**31 - 1],
        -6: [0, 0],
    }
    invalid_vectors = [(7, None), (8, [1, None]), (None, [1, 1])]
    vectors_df = with_conflicting_columns(
        table(
            spark, [*valid_vectors.items(), (1, [3, -1]), (1, [2, 9]), *invalid_vectors]
        )
    )
    assert sorted(
        map(tuple, top_k(build_index(vectors_df), vectors_df, 10).collect())
    ) == brute_force_top_k(valid_vectors, sorted(valid_vectors), 10)


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(
    spark, tmp_path
):
    embeddings = [
        {"vec_id": n, "embedding": [x, 0.0]} for n, x in enumerate([1.0, 2.0, 4e6])
    ]
    write_rows(
        tmp_path / "embeddings.parquet",
        build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE)),
        embeddings,
    )
    assert min(map(tuple, nearest_vectors(spark, str(tmp_path)).collect())) == (
        0,
        1,
        2,
        4_000_000 * 1024**2,
    )

    vectors_df = table(spark, [(0, [4]), (1, [5]), (2, [-(2**62)])])
    assert top_k(build_index(vectors_df), vectors_df.limit(1), 1).first().score == 20
    with pytest.raises(OverflowError, match="vector 2 for query 0"):
        top_k(build_index(vectors_df), vectors_df.limit(1), 2)


def test_components_outside_int64_range_are_scored_exactly(spark, tmp_path):
    vectors = [
        [1.0, 1.0, 1.0, 0.0],
        [2.0, 0.0, 0.0, 3e38],
        [1e30, 3.0, -1e30, 0.0],
        [1.0, 0.0, 0.0, 0.0],
    ]
    embeddings = [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)
    ]
    write_rows(
        tmp_path / "embeddings.parquet",
        build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE)),
        embeddings,
    )
    actual = sorted(map(tuple, nearest_vectors(spark, str(tmp_path)).collect()))
    assert actual == [
        (0, 1, 2, 3 * 1024**2),
        (0, 2, 1, 2 * 1024**2),
        (0, 3, 3, 1024**2),
    ]


def test_floors_float_components_and_skips_non_finite_vectors(spark):
    vectors = [[2.9], [-0.5], [3.5], [float("nan")], [float("-inf")], [None], None]
    rows = [{"vec_id": n, "vector": vector} for n, vector in enumerate(vectors)]
    vectors_df = make_dataframe(
        spark, build_schema(vec_id=LONG, vector=ArrayType(DOUBLE)), rows
    )
    actual = sorted(
        map(tuple, top_k(build_index(vectors_df), vectors_df, 10).collect())
    )
    assert actual == brute_force_top_k({0: [2], 1: [-1], 2: [3]}, [0, 1, 2], 10)


def test_handles_empty_index(spark):
    assert top_k(build_index(table(spark, [])), table(spark, [(1, [1])]), 3).isEmpty()


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    values = [0.9999, -0.0001, None, float("nan"), float("-inf"), 1e300]
    embeddings_df = make_dataframe(
        spark, build_schema(embedding=ArrayType(DOUBLE)), [{"embedding": values}]
    )
    assert embeddings_df.select(quantize("embedding", 1024)).first()[0] == [
        1023,
        -1,
        None,
        None,
        None,
        1024 * 1e300,
    ]
    with pytest.raises(Exception, match="exceeds a double"):
        embeddings_df.select(quantize("embedding", 2**30)).first()
