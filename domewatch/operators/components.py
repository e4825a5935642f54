"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration replaces every node with the lowest-ranked node in its neighbourhood, using a new
pseudo-random ranking. This removes at least a quarter of the nodes on average for any topology, so
the iteration count is logarithmic even for long chains. Here the neighbourhood includes all nodes
connected within a single edge batch of a task, which usually removes far more.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.operators.skew import skew_join
from domewatch.workspace import truncate_lineage

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with its ``component``.

    Each component is identified by one of its nodes. Nodes must be non-null strings or numbers.
    Represent an isolated node as a self-loop.
    """
    mappings = []
    for seed in itertools.count():
        star_edges = truncate_lineage(
            _build_local_star_edges(edges, seed, edges_per_batch)
        )
        min_rank_root = F.min_by("root", F.struct(_node_hash("root", seed), "root"))
        assignments = truncate_lineage(
            star_edges.groupBy("node").agg(
                min_rank_root.alias("component"),
                (F.min("root") != F.max("root")).alias("is_bridge"),
            )
        )
        mappings.append(assignments.drop("is_bridge"))
        if assignments.filter("is_bridge").isEmpty():
            break
        edges = _relabel_nodes(
            _relabel_nodes(star_edges.toDF("a", "b"), "a", assignments),
            "b",
            assignments,
        )
        edges = edges.filter(F.col("a") != F.col("b")).distinct()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = truncate_lineage(_relabel_nodes(mapping, "component", labels))
    return labels


def _node_hash(node: str, seed: int):
    return F.xxhash64(F.lit(seed), node)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` found in ``mapping``. High-degree nodes skew this join."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def _build_local_star_edges(
    edges: DataFrame, seed: int, edges_per_batch: int
) -> DataFrame:
    """Link each ``node`` to ``root``, the lowest-ranked node of its component within a batch."""

    def contract_batch(table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            table["a"].chunks + table["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([table["rank_a"], table["rank_b"]])
        sort_idx = np.argsort(ranks)
        a, b = np.argsort(sort_idx)[codes].reshape(2, -1)
        root = np.arange(len(nodes))
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes.take(sort_idx), "root": nodes.take(sort_idx[root])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_per_batch):
                buffer.append(batch.slice(offset, edges_per_batch))
                n_buffered_rows += buffer[-1].num_rows
                if n_buffered_rows >= edges_per_batch:
                    yield contract_batch(pa.Table.from_batches(buffer))
                    buffer, n_buffered_rows = [], 0
        if buffer:
            yield contract_batch(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.select(
        "a",
        "b",
        _node_hash("a", seed).alias("rank_a"),
        _node_hash("b", seed).alias("rank_b"),
    )
    return ranked_edges.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )
