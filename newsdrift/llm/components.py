"""Distributed connected components. No single task needs to hold the whole graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, collect_set, explode, least

from newsdrift.llm.frames import materialize_compacted, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) rows for a two-column edge list, where `root` is the smallest id in the component.

    Root nodes have no row of their own. Each iteration first reduces every batch of edges to star graphs, leaving
    each node at most one parent per batch regardless of its degree. It then links both endpoints of each edge to the
    smallest id adjacent to either, which also halves long paths. Iteration stops when only stars remain.
    """
    while True:
        stars = edges.mapInArrow(_reduce_to_stars, "node long, root long")
        nodes = stars.groupBy("node").agg(collect_set("root").alias("roots"))
        star_edges = nodes.select(
            "node", array_min("roots").alias("beside"), explode("roots").alias("root")
        )
        parents = nodes.select(
            col("node").alias("root"), array_min("roots").alias("above")
        )
        joined = salted_join(star_edges, parents, "root", "node", "left")
        updates = materialize_compacted(
            joined.select("node", "root", least("beside", "above").alias("target"))
        )
        if updates.filter("target < root").isEmpty():
            return updates.drop("target")
        edges = updates.select(explode(array("node", "root")), "target")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, node_indices = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = np.arange(len(ids))
        endpoints = node_indices.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_non_root = ids[roots] < ids
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[roots[is_non_root]]}
        )
