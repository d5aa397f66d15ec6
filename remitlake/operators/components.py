"""Connected components by iterative randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
iteration assigns new random priorities and labels each node with its lowest-priority neighbour, which
shrinks the graph by a constant factor regardless of its diameter. This implementation considers not
just direct neighbours, but every node reachable within the same partition of the edges.
"""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from remitlake.operators.joins import join_on_key
from remitlake.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000

# This is the only Python code that runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Replace `node_col` in `df` with a label that uniquely identifies the node's connected component.

    `edges` has two non-null columns of the nodes' type, `source` and `target`. Edges are partitioned
    round-robin, so a high-degree node does not cause skew.
    """
    label_mappings = []
    for iteration in count():
        edges = materialize(edges.filter("source <> target").distinct())
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break
        label_mapping = materialize(
            _choose_component_labels(edges.repartition(num_partitions), iteration)
        )
        label_mappings.append(label_mapping)
        if num_partitions == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", label_mapping), "target", label_mapping
        )
    if not label_mappings:
        return df

    # Later mappings are smaller, so they are composed first and `df` is joined only once.
    composed_mapping = label_mappings.pop()
    while label_mappings:
        composed_mapping = _relabel_nodes(
            label_mappings.pop(), "name", composed_mapping
        )
    return _relabel_nodes(df, node_col, composed_mapping)


def find_component_roots(
    source: np.ndarray, target: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in the component of each node in `range(num_nodes)`, given in-memory edges."""
    roots = np.arange(num_nodes)
    while (roots[source] != roots[target]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[source], roots[target]),
            np.minimum(roots[source], roots[target]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _choose_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    node_type = edges.schema["source"].dataType.simpleString()
    local_labels = edges.withColumns(priorities).mapInArrow(
        _find_local_components, f"node {node_type}, name {node_type}, priority long"
    )
    return local_labels.groupBy("node").agg(
        F.min(struct("priority", "name"))["name"].alias("name")
    )


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    lookup = label_mapping.select(
        col("node").alias(column), col("name").alias("_new_name")
    )
    return (
        join_on_key(df, lookup, [column])
        .withColumn(column, coalesce("_new_name", column))
        .drop("_new_name")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-priority node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priorities[endpoints.indices] = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    priority_order = np.argsort(priorities)
    source, target = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)
    roots = find_component_roots(source, target, len(priorities))
    nodes = endpoints.dictionary.take(priority_order)
    yield pa.record_batch(
        {
            "node": nodes,
            "name": nodes.take(roots),
            "priority": priorities[priority_order][roots],
        }
    )
