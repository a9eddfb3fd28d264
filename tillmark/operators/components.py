"""Connected components by recursive graph contraction.

Each pass runs union-find locally within each partition. A node that appears in several partitions
links its local roots, and these links form the smaller graph for the next pass. Roots are chosen by
a new pseudo-random priority on each pass, so long chains shrink geometrically regardless of their ids.
A high-degree node's edges may span any number of partitions, and each local merge emits that node only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, row_number, xxhash64

from tillmark.operators.joins import lookup_join
from tillmark.workspace import materialize

EDGES_IN_MEMORY = 1_000_000

_Batches = Iterator[pa.RecordBatch]


def _make_local_root_finder(edge_buffer_size: int) -> Callable[[_Batches], _Batches]:
    """Return a `mapInArrow` function that maps edges to (node, root) rows using a bounded edge buffer."""

    def find_roots(edges: pa.Table) -> pa.RecordBatch:
        def concat_columns(first_col: str, second_col: str) -> np.ndarray:
            return np.concatenate(
                [edges[first_col].to_numpy(), edges[second_col].to_numpy()]
            )

        nodes, first_indices, endpoint_indices = np.unique(
            concat_columns("a", "b"), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            concat_columns("priority_a", "priority_b")[first_indices], kind="stable"
        )
        nodes, (a, b) = nodes[priority_order], np.argsort(priority_order)[
            endpoint_indices
        ].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_partition(batches: _Batches) -> _Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edge_buffer_size:
                yield find_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield find_roots(pa.Table.from_batches(buffer))

    return process_partition


def label_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return (node, label) for each node in the edge list (a, b), with one label per connected component."""
    # Sort for determinism, so that a recomputed task builds the same trees as the original attempt.
    local_roots = (
        edges.hint("rebalance", "b")
        .sortWithinPartitions("b", "a")
        .withColumns(
            {f"priority_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(
            _make_local_root_finder(EDGES_IN_MEMORY), "node bigint, root bigint"
        )
    )
    node_window = Window.partitionBy("node").orderBy("root")
    ranked_roots = materialize(
        local_roots.withColumns(
            {
                "label": first("root").over(node_window),
                "root_no": row_number().over(node_window),
            }
        )
    )
    labels = ranked_roots.filter(col("root_no") == 1).select("node", "label")
    contracted_edges = ranked_roots.filter(col("root") != col("label")).select(
        col("root").alias("a"), col("label").alias("b")
    )
    if contracted_edges.isEmpty():
        return labels

    label_mapping = label_components(contracted_edges.distinct(), seed + 1).toDF(
        "label", "merged_label"
    )
    relabeled = labels.join(label_mapping, "label", "left")
    return materialize(
        relabeled.select("node", coalesce("merged_label", "label").alias("label"))
    )


def find_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, group_id, group_size) for each distinct `id`, where `group_id` is the minimum id in its component.

    `edges` must have two id columns. An id with no edges forms a singleton component.
    """
    a, b = (col(name).cast("long") for name in edges.columns)
    labels = label_components(edges.filter(a != b).select(a.alias("a"), b.alias("b")))
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup_join(labels, components, "label").withColumnRenamed("node", "id")
    return ids.join(members, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def link_ids_by_key(df: DataFrame) -> DataFrame:
    """Link ids that share a `key` by adding the key's minimum id to each row as `anchor`.

    A key with n ids produces n edges rather than all pairs. Rows whose key is null or has only one id are dropped.
    """
    df = df.filter(col("key").isNotNull())
    shared_keys = (
        df.groupBy("key")
        .agg(F.min("id").alias("anchor"), F.max("id").alias("highest"))
        .filter(col("anchor") < col("highest"))
    )
    return lookup_join(df, shared_keys.select("key", "anchor"), "key")
