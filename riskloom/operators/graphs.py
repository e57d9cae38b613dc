"""Connected components and reachability over an edge list with ``src`` and ``dst`` columns.

Both algorithms take a number of iterations logarithmic in the graph size. Each iteration is
checkpointed to shared storage, so losing an executor reruns a task rather than the whole lineage.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join, skew_aware_left_join
from riskloom.sources.folders import materialize, scratch_folder

# A task merges about this many edges at a time, which bounds its memory usage.
EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges_df: DataFrame,
    edges_per_merge: int = EDGES_PER_MERGE,
    parent: str | None = None,
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the id of a representative node.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration maps every node to the lowest-hash node known to be connected
    to it, then relabels the edges. Tasks first merge their local edges to speed up convergence,
    and iteration stops once the remaining edges fit in a single merge. No step collects a node's
    adjacency list. The result is materialized under ``parent``.
    """
    remaining_df = edges_df.select(
        F.col("src").cast("bigint"), F.col("dst").cast("bigint")
    )
    with scratch_folder(edges_df.sparkSession, "components") as scratch_dir:
        mapping_dfs = []
        for seed in count():
            remaining_df = materialize(
                remaining_df.filter(F.col("src") != F.col("dst")), scratch_dir
            )
            if remaining_df.count() <= edges_per_merge:
                break
            rebalanced_df = remaining_df.hint("rebalance", "src")
            stars_df = materialize(
                _build_local_stars(rebalanced_df, seed, edges_per_merge), scratch_dir
            )
            representative = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
            mapping_dfs.append(
                stars_df.groupBy("node").agg(representative.alias("component"))
            )
            remaining_df = _relabel_edges(stars_df, mapping_dfs[-1])

        final_stars_df = _build_local_stars(
            remaining_df.coalesce(1), seed, edges_per_merge
        )
        components_df = final_stars_df.toDF("node", "component")
        for mapping_df in reversed(mapping_dfs):
            final_labels_df = components_df.toDF("component", "final")
            components_df = lookup_join(
                mapping_df, final_labels_df, "component"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return materialize(components_df, parent)


def _relabel_edges(stars_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    edges_df = stars_df.filter(F.col("node") != F.col("leader"))
    edges_df = lookup_join(
        edges_df, mapping_df.toDF("leader", "src"), "leader", "inner"
    )
    return edges_df.join(mapping_df.toDF("node", "dst"), "node").select("src", "dst")


def _build_local_stars(
    edges_df: DataFrame, seed: int, edges_per_merge: int
) -> DataFrame:
    """Pair each node with the ``leader`` of its local component within a partition."""
    ranks = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    ranked_df = edges_df.select("*", *ranks)
    return ranked_df.mapInArrow(
        _make_star_builder(edges_per_merge), "node bigint, leader bigint"
    )


def _make_star_builder(edges_per_merge: int) -> Callable:
    """Return the ``mapInArrow`` function as a closure, so executors don't need this library."""

    def merge_edges(edges: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([edges["src"], edges["dst"]])
        ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])
        nodes, first_indices, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices])
        left, right = np.argsort(rank_order)[inverse].reshape(2, -1)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            is_unmerged = root[left] != root[right]
            left = root[left[is_unmerged]]
            right = root[right[is_unmerged]]
        return pa.record_batch(
            {"node": nodes[rank_order], "leader": nodes[rank_order][root]}
        )

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_merge:
                yield merge_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield merge_edges(pa.Table.from_batches(buffer))

    return build_stars


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``src`` to every other reachable ``dst``.

    Once all distances up to n are known, a longer shortest path of up to 2n hops is a path of
    exactly n hops followed by a known path. Each iteration therefore doubles the search depth.
    """
    direct_df = (
        edges_df.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    with scratch_folder(edges_df.sparkSession, "hops") as scratch_dir:
        paths_df = materialize(direct_df.withColumn("hops", F.lit(1)), scratch_dir)
        depth = max_hops = 1
        while max_hops == depth:
            new_paths_df = materialize(_extend_paths(paths_df, depth), scratch_dir)
            paths_df = paths_df.unionByName(new_paths_df)
            depth, max_hops = 2 * depth, new_paths_df.agg(F.max("hops")).first()[0]
        return materialize(paths_df)


def _extend_paths(paths_df: DataFrame, depth: int) -> DataFrame:
    frontier_df = paths_df.filter(F.col("hops") == depth).select(
        "src", F.col("dst").alias("via")
    )
    return (
        skew_aware_left_join(
            frontier_df, paths_df.withColumnRenamed("src", "via"), "via"
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg((F.min("hops") + depth).alias("hops"))
        .join(paths_df, ["src", "dst"], "left_anti")
    )
