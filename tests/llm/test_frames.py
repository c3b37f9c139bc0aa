"""Test salted joins, row numbering, sampling and connected components against pure Python expected values."""

import random

from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    spark_partition_id,
)

from newsdrift.llm.components import connected_components
from newsdrift.llm.frames import (
    hash_sample,
    salted_join,
    row_number_in_group,
    with_group_totals,
)
from newsdrift.schemas import LONG, build_schema
from tests.support import make_dataframe, collect_as_map


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((9, leaf) for leaf in range(20)), (50, 50)]
    components = connected_components(
        make_dataframe(
            spark, build_schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
        )
    )
    assert collect_as_map(components, "node", "root") == dict.fromkeys(
        range(101, 160), 100
    ) | dict.fromkeys(range(1, 20), 0)


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        sorted(hash_sample(spark.range(5000, numPartitions=n_partitions), 50).collect())
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert hash_sample(spark.range(30), 50).count() == 30


def test_joins_and_row_numbering_spread_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed = spark.range(4000).withColumn("key", greatest("id", lit(3000)))
    with_totals = with_group_totals(skewed, "key", "id", count("*").alias("value"))
    joined = salted_join(
        skewed,
        spark.range(5000).selectExpr("id AS key", "id + 1 AS value"),
        "key",
        "id",
    )
    numbered = row_number_in_group(skewed, "key", ["id"], "value")

    for result in (with_totals, joined, numbered):
        partition_counts = result.groupBy(spark_partition_id().alias("task")).agg(
            count_if(col("value") >= 0).alias("n")
        )
        sizes = collect_as_map(partition_counts, "task", "n").values()
        assert sum(sizes) == 4000 and max(sizes) < 1000
    assert set(
        collect_as_map(with_totals.filter("key = 3000"), "id", "value").values()
    ) == {3001}
    assert set(collect_as_map(joined.filter("key = 3000"), "id", "value").values()) == {
        3001
    }
    assert set(collect_as_map(numbered.filter("key = 3000"), "value", "id")) == set(
        range(3001)
    )
