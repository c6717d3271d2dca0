"""Find the connected components of a graph with integer nodes by iterative contraction.

Each iteration repartitions the edges evenly and contracts every partition-local component to a single root node.
A node that appears in several partitions links their roots, and those links form the next, smaller graph. Roots
are chosen at random in every iteration, so chains shrink by a constant factor regardless of node numbering, and a
high-degree node produces only one row per partition.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import join_lookup
from footfall.sources.scratch import materialize_with_metric

# Each iteration uses enough partitions that no task processes more than this many edges.
EDGES_PER_TASK = 1_000_000

# As in a tree aggregation, each task merges the output of this many tasks from the previous iteration.
_FAN_IN = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for both endpoints of every edge ``(source, target)``, ignoring self-loops.

    Each component is identified by one of its nodes.
    """
    non_loop_edges = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )
    edges, edge_count = materialize_with_metric(non_loop_edges, F.count("*"))
    partition_count = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parent_mappings: list[DataFrame] = []
    while edge_count or not parent_mappings:
        partition_count = max(partition_count, ceil(edge_count / EDGES_PER_TASK))
        local_roots = _contract_within_partitions(
            edges.repartition(partition_count), seed=len(parent_mappings)
        )
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("parent"), F.collect_set("root").alias("roots")
        )
        roots, edge_count = materialize_with_metric(
            roots.coalesce(partition_count), F.sum(F.size("roots") - 1)
        )
        parent_mappings.append(roots.select("node", "parent"))
        other_roots = F.array_remove("roots", F.col("parent"))
        edges = roots.select(
            F.col("parent").alias("source"), F.explode(other_roots).alias("target")
        )
        partition_count = ceil(partition_count / _FAN_IN)

    labels = parent_mappings.pop().withColumnRenamed("parent", "component")
    for parent_mapping in reversed(parent_mappings):
        labels = join_lookup(
            parent_mapping,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        ).select("node", F.coalesce("component", "parent").alias("component"))
    return labels


def _contract_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in each partition to the ``root`` of its partition-local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["source"], batch["target"]]) for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).astype(np.int64), return_inverse=True
        )
        hashes = nodes
        for multiplier in np.random.default_rng(seed).integers(1 << 62, size=2) * 2 + 1:
            hashes = (hashes ^ (hashes >> 31)) * multiplier + multiplier
        permutation = np.argsort(hashes)
        nodes = nodes[permutation]
        endpoints = np.argsort(permutation)[endpoints.reshape(-1, 2)]
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
