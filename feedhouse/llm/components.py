"""Cluster near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.graph import contract_to_stars
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_within_partitions(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    """Contract edges in memory within each partition, so the distributed contraction needs fewer iterations."""

    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return pa.record_batch(
            list(compute_star_edges(table["high"].to_numpy(), table["low"].to_numpy())),
            ["high", "low"],
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    n_partitions = max(1, ceil(edges_df.count() / links_per_task))
    return edges_df.coalesce(n_partitions).mapInArrow(
        contract_partition, "high long, low long"
    )


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes_df`` must have unique 64-bit ``node`` values, and ``edges_df`` holds node pairs as ``high`` and ``low``.
    Both inputs are read more than once.
    """
    stars_df = contract_to_stars(
        _contract_within_partitions(edges_df, links_per_task)
    ).toDF("node", "root")
    node_roots_df = materialize(
        nodes_df.join(stars_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids_df = node_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_summary(node_roots_df, component_ids_df, ["root"]).drop("root")
