"""Connected components of a graph, by randomised contraction.

Each iteration draws a new random order and merges every node into the lowest-ranked of itself and its
neighbours (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The graph
shrinks by a constant factor per iteration on average and converged components drop out, so even a very
long chain needs only a logarithmic number of iterations, each cheaper than the last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.sources.workspace import checkpoint_to_shared_dir, scratch_space


def connected_components(edges: DataFrame, max_task_edges: int = 0) -> DataFrame:
    """Label every ``node`` with a ``component``, a representative node of its connected component.

    ``edges`` has columns ``a`` and ``b`` of the same orderable type. Edge direction and duplicate edges
    are ignored, and isolated nodes are omitted.

    Scheduling overhead dominates the last iterations, so once the graph has at most ``max_task_edges``
    edges, a single task finishes it in memory. Nodes must then be primitive values or structs of them.
    """
    with scratch_space(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        graph, edge_count = scratch.counted_table(_normalize_edges(edges))
        while edge_count > max_task_edges:
            mappings.append(
                scratch.table(_choose_merge_targets(graph, seed=len(mappings)))
            )
            graph, edge_count = scratch.counted_table(
                _contract_graph(graph, mappings[-1])
            )
        if edge_count:
            mappings.append(scratch.table(_label_in_single_task(graph)))

        labels = mappings.pop() if mappings else graph.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = _compose_labels(mapping, labels)
        return checkpoint_to_shared_dir(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Choose each node's merge target. Nodes are ranked by hash, so task retries are deterministic."""
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS rank, a AS node), struct(xxhash64({seed}, b) AS rank, b AS node))"
    candidates = graph.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        graph = (
            graph.withColumnRenamed(endpoint, "node")
            .join(mapping.toDF("node", endpoint), "node")
            .drop("node")
        )
    return _normalize_edges(graph)


def _label_in_single_task(graph: DataFrame) -> DataFrame:
    """Label a small graph by union-find, linking each root to its lowest neighbouring root until convergence."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = pa.Table.from_batches(batches)
        node_values = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
        fields = (
            node_values.flatten()
            if pa.types.is_struct(node_values.type)
            else [node_values]
        )
        endpoints = 0
        for field in fields:
            ranks = pc.rank(field, tiebreaker="dense").to_numpy().astype(np.int64)
            _, first_indices, endpoints = np.unique(
                endpoints * len(node_values) + ranks,
                return_index=True,
                return_inverse=True,
            )
        nodes = node_values.take(first_indices)
        roots = np.arange(len(first_indices))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})

    return graph.coalesce(1).mapInArrow(
        label_partition, graph.toDF("node", "component").schema
    )


def _compose_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Compose two label mappings. A component missing from the later mapping has already converged."""
    joined = earlier_labels.join(
        later_labels.toDF("component", "final"), "component", "left"
    )
    return joined.selectExpr("node", "coalesce(final, component) AS component")
