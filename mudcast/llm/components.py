"""Distributed connected components for graphs that need not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from mudcast.llm.frames import (
    ColumnDict,
    coalesce_batches,
    map_batch_iterator,
    materialize,
)

EDGES_PER_TASK = 1 << 20


def _contract_edges(edges: pa.RecordBatch) -> ColumnDict:
    """Replace ``edges`` with edges from each node directly to the minimum node of its component in this batch."""
    nodes, endpoints = np.unique_inverse(
        np.stack([edges["node"].to_numpy(), edges["label"].to_numpy()])
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "label": nodes[parent[is_non_root]]}


def _run_star_round(edges: DataFrame) -> DataFrame:
    """Run a large-star and a small-star step (Kiveris et al., 2014) without collecting any node's adjacency list."""

    def min_label_per_node(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy("node").agg(F.min("label")).toDF(join_key, "least")

    large_star = edges.join(min_label_per_node(edges, "label"), "label", "left").select(
        "node", coalesce("least", "label")
    )
    large_star = materialize(large_star.toDF("node", "label"))
    relinked_node = when(col("label") == col("least"), col("node")).otherwise(
        col("label")
    )
    return materialize(
        large_star.join(min_label_per_node(large_star, "node"), "node")
        .select(relinked_node, "least")
        .toDF("node", "label")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one label and every label is a root."""
    endpoints = edges.select(posexplode(array("node", "label")).alias("side", "id"))
    is_unresolved = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``label``, omitting the minimum nodes themselves.

    Input edges are given by the long columns ``a`` and ``b``. Each task first contracts its own edges locally, which
    leaves little work for the distributed rounds.
    """
    edges = materialize(
        input_edges.where("a != b").select(
            greatest("a", "b").alias("node"), least("a", "b").alias("label")
        )
    )

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnDict]:
        return map(_contract_edges, coalesce_batches(batches, edges_per_task))

    while num_edges := edges.count():
        edges = materialize(
            map_batch_iterator(
                edges.coalesce(math.ceil(num_edges / edges_per_task)),
                contract_partition,
                "node long, label long",
            )
        )
        if _has_converged(edges):
            break
        edges = _run_star_round(edges)
    return edges
