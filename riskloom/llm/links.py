"""Cluster linked rows into connected components, for both texts and vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import attach
from riskloom.operators.graphs import connected_components
from riskloom.sources.folders import materialize


def find_exact_duplicates(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each ``id`` with a duplicated ``digest``, plus its group's smallest id and size."""
    digests = df.select("id", "digest").dropna()
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(groups.filter(F.col("copies") > 1), scratch_dir)
    return materialize(
        attach(digests, duplicates, "digest", "inner").drop("digest"), scratch_dir
    )


def assign_component_ids(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each ``id`` in ``edges`` with the smallest id in its component, as ``class_id``."""
    nodes = connected_components(edges.toDF("src", "dst"), parent=scratch_dir)
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("class_id")), scratch_dir
    )
    clusters = attach(nodes, min_ids, "component").select(
        F.col("node").alias("id"), "class_id"
    )
    return materialize(clusters, scratch_dir)


def find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix.

    One edge from each node to its root gives the same components as the full edge set.
    """
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(is_unvisited):
        frontier = [root] if is_unvisited[root] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
