"""Connected components by iterative graph contraction.

In each iteration, tasks find the components of their local edges, each node is assigned the lowest-priority root
that any task found for it, and the edges are rewritten between those roots. Priorities are rehashed on every
iteration, so the graph is expected to shrink by a constant factor regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradegrain.functions.seeded import seeded_hash
from tradegrain.functions.sql import named, with_columns
from tradegrain.sources.scratch import materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges in the string columns `a` and `b`.

    A component is identified by one of its nodes. A task holds about `edges_per_chunk` edges in memory
    at a time, regardless of component size. Every join is against a materialized table, so adaptive query
    execution can split the skewed partition of a giant component.
    """
    root_mappings: list[DataFrame] = []
    while True:
        seed = len(root_mappings)
        distinct_edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        prioritized = with_columns(
            distinct_edges,
            a_priority=seeded_hash(seed, "a"),
            b_priority=seeded_hash(seed, "b"),
        )
        local_roots = materialize(
            prioritized.mapInArrow(
                _make_local_root_finder(edges_per_chunk), "node string, root string"
            )
        )
        lowest_root = f"min_by(root, struct({seeded_hash(seed, 'root')}, root))"
        root_mapping = materialize(
            local_roots.groupBy("node").agg(*named(component=lowest_root))
        )
        root_mappings.append(root_mapping)
        edges = materialize(
            local_roots.join(root_mapping.selectExpr("node", "component AS a"), "node")
            .join(root_mapping.selectExpr("node AS root", "component AS b"), "root")
            .filter("a <> b")
            .select("a", "b")
        )
        if edges.isEmpty():
            return _compose_root_mappings(root_mappings)


def _compose_root_mappings(root_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final component by composing the mappings, starting from the last and smallest."""
    components = root_mappings[-1]
    for mapping in reversed(root_mappings[:-1]):
        final_roots = components.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = mapping.join(final_roots, "component", "left")
        components = materialize(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return components


def _make_local_root_finder(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function. It is self-contained, so executors do not need this package installed."""

    def find_chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        endpoint_ids = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[endpoint_ids] = np.concatenate(
            [chunk["a_priority"].to_numpy(), chunk["b_priority"].to_numpy()]
        )
        priority_order = np.argsort(priority)
        a, b = np.argsort(priority_order)[endpoint_ids].reshape(2, -1)
        root = np.arange(len(priority))
        # Union-find on nodes numbered by priority: link each edge's higher root to its lower, then compress paths.
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(priority_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                buffer.append(batch.slice(start, edges_per_chunk))
                edge_count += buffer[-1].num_rows
                if edge_count >= edges_per_chunk:
                    yield find_chunk_roots(pa.Table.from_batches(buffer))
                    buffer, edge_count = [], 0
        if buffer:
            yield find_chunk_roots(pa.Table.from_batches(buffer))

    return find_local_roots
