"""Compute connected components by merging the partial components found by individual tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, explode

from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.scratch import materialize

MEMBERSHIP_SCHEMA = "node bigint, root bigint"
EDGE_BATCH_SIZE = 2**20


def find_local_components(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield partial components as `MEMBERSHIP_SCHEMA` batches from edge arrays of shape (2, n).

    Edges are contracted in bounded batches. Each partial component's root is its minimum node ID.
    """
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= EDGE_BATCH_SIZE:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_edges(np.hstack(buffer))


def merge_components(memberships: DataFrame) -> DataFrame:
    """Return one row per `node`, with the minimum node ID of its full component as `root`.

    A node with multiple roots creates edges between them. These edges form a smaller graph,
    which is contracted in turn until every node has one root. Edges are balanced across tasks,
    and a node has one root per partial component, so no task has to hold an entire component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return find_local_components(np.array(batch.columns) for batch in batches)

    levels = []
    while True:
        level = materialize(
            memberships.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        level = level.withColumn("root", array_min("roots"))
        levels.append(level.select("node", "root"))
        edges = level.select(explode("roots").alias("node"), "root").filter(
            "node != root"
        )
        if edges.isEmpty():
            break
        symmetric_edges = edges.union(edges.select("root", "node")).distinct()
        memberships = symmetric_edges.hint("rebalance", "node").mapInArrow(
            contract_partition, MEMBERSHIP_SCHEMA
        )

    merged = levels.pop()
    for level in reversed(levels):
        joined = join_lookup(
            level, merged.toDF("root", "top"), "root", "left", spread_by="node"
        )
        merged = materialize(
            joined.select("node", coalesce("top", "root").alias("root"))
        )
    return merged


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each root to its minimum adjacent root and compress paths until convergence."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
