"""Connected components by iterative local contraction."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on_key
from skyledger.sinks.scratch import materialize

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, chunk_edges: int = 2_000_000) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given 64-bit (``source``, ``target``) edges.

    Each pass range-partitions the edges by id. Within each chunk of about ``chunk_edges`` edges, a task
    contracts connected nodes to their minimum id. Only nodes assigned different roots in different
    chunks produce edges for the next pass. If neighbours have nearby ids, two or three passes are
    enough for any chain length; with scattered ids the graph shrinks geometrically.
    """
    find_chunk_roots = _make_root_finder(chunk_edges)
    is_min_root = F.col("root") == F.col("component")
    bidirectional_edges = F.expr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    levels = []
    while True:
        observation = Observation()
        roots = materialize(
            edges.select(bidirectional_edges)
            .repartitionByRange("source", "target")
            # Sort so that a retried task builds the same chunks and produces the same output.
            .sortWithinPartitions("source", "target")
            .mapInArrow(find_chunk_roots, "node bigint, root bigint")
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
            .distinct()
            .observe(observation, F.count_if(~is_min_root).alias("n_open"))
        )
        levels.append(roots.filter(is_min_root).select("node", "component"))
        if not observation.get["n_open"]:
            break
        edges = (
            roots.filter(~is_min_root)
            .selectExpr("root AS source", "component AS target")
            .distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = labels.selectExpr("node AS component", "component AS merged")
        labels = materialize(
            join_on_key(level, merged, "component", "left").select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return labels


def _make_root_finder(chunk_edges: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so it is pickled by value and workers need only NumPy."""

    def contract(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in table.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def find_chunk_roots(batches: Batches) -> Batches:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += batch.num_rows
            if size >= chunk_edges:
                yield contract(chunk)
                chunk, size = [], 0
        if size:
            yield contract(chunk)

    return find_chunk_roots
