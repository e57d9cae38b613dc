"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Documents that match on a band share a bucket, but edges are based only on exact similarity. A
bucket can hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are reduced to one representative each.
2. Each document is compared with one block of its largest bucket. This connects groups of
   near-duplicates at a cost linear in their size.
3. A bucket that still spans multiple clusters may contain a missed edge. Two similar documents must
   share one of their rarest shingles (prefix filtering; Bayardo, Ma and Srikant, 2007), which
   prunes those that only have a passage in common. The rest are compared block against block.

Tasks compare blocks of bounded size and emit one edge per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import mix64
from riskloom.llm.batches import (
    CHUNK_ROWS,
    group_into_lists,
    map_chunks,
    map_groups,
    iter_text_chunks,
    sanitize_text,
)
from riskloom.llm.darts import (
    compute_band_keys,
    compute_minhash_signatures,
    expand_weighted_elements,
)
from riskloom.llm.frames import (
    attach,
    join_lookup,
    deduplicate_by_id,
    with_struct_fields,
)
from riskloom.llm.links import (
    find_exact_duplicates,
    find_local_roots,
    assign_component_ids,
)
from riskloom.llm.tiles import TILE_KEYS, assign_block, assign_tiles
from riskloom.llm.words import find_words
from riskloom.sources.folders import materialize, scratch_folder

# Shingle hashes are truncated so the high bits can hold the text's row index within its chunk.
_SHINGLE_BITS = 64 - (CHUNK_ROWS - 1).bit_length()

# Fixed cost per document, in shingles, which bounds the number of documents in a block.
_DOCUMENT_OVERHEAD = 400

_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are linked if their weighted Jaccard similarity is at least ``min_similarity``.

    Elements are shingles of ``shingle_words`` words, weighted by frequency. A pair with similarity
    s shares no band with probability (1 - s ** band_rows) ** bands: by default 3 in a million at
    0.8. ``block_shingles`` sets how much a task compares at once and does not affect the result.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 250_000


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Add ``class_id``, the cluster's smallest ``doc_id``, and ``kept``, true for that document.

    Texts are compared in full. A text shorter than a shingle counts as one shingle, and a text with
    no words matches only identical text; null is treated as empty. Rows sharing an id are one
    document, using the text that sorts first. Rows with a null id are kept and have no cluster.
    Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    joined, cluster_col = _with_cluster_ids(docs, rule)
    class_id = F.coalesce(cluster_col, F.col("doc_id").cast("bigint"))
    return joined.withColumns(
        {"class_id": class_id, "kept": F.isnull(cluster_col)}
    ).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, one per cluster, unchanged."""
    joined, cluster_col = _with_cluster_ids(docs, rule)
    return joined.where(F.isnull(cluster_col)).drop(cluster_col)


def _with_cluster_ids(docs: DataFrame, rule: SimilarityRule) -> tuple[DataFrame, str]:
    """Return ``docs`` with a cluster id column, set only on duplicates, and that column's name."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.where(doc_id.isNotNull()).select(doc_id.alias("id"), sanitize_text())
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        sketches = materialize(_compute_sketches(texts, rule), scratch_dir)
        exact_duplicates = find_exact_duplicates(sketches, scratch_dir).where(
            F.col("id") != F.col("original")
        )
        members = _find_shared_buckets(
            attach(sketches, exact_duplicates, "id", "left_anti"), rule, scratch_dir
        )
        largest_buckets = materialize(_select_largest_buckets(members), scratch_dir)
        candidates = materialize(
            attach(texts, largest_buckets.select("id"), "id", "left_semi"), scratch_dir
        )

        tile_members = largest_buckets.select(
            "tile", F.explode(F.array("id", "leader")).alias("id")
        ).distinct()
        initial_edges = materialize(
            _build_similarity_edges(tile_members, candidates, rule), scratch_dir
        )
        unresolved = _find_mixed_bucket_members(
            members, assign_component_ids(initial_edges, scratch_dir), scratch_dir
        )
        candidate_groups = _build_candidate_groups(
            attach(candidates, unresolved, "id", "inner"), rule, scratch_dir
        )
        tiled = assign_tiles(
            candidate_groups, _document_cost(), rule.block_shingles, scratch_dir
        )
        extra_edges = _build_similarity_edges(
            tiled.select(F.xxhash64(*TILE_KEYS).alias("tile"), "id"), candidates, rule
        )

        edges = initial_edges.union(extra_edges).union(
            exact_duplicates.select("id", "original")
        )
        clusters = assign_component_ids(edges, scratch_dir)
        duplicates = materialize(clusters.where(F.col("id") != F.col("class_id")))
    return join_lookup(docs, doc_id, duplicates)


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute each text's ``digest``, ``size`` in shingles and LSH ``buckets``, one per band."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        doc_indices, elements = _expand_weighted_shingles(chunk["text"], rule)
        sizes = np.bincount(doc_indices, minlength=len(chunk))
        signatures = compute_minhash_signatures(
            doc_indices, elements, len(chunk), rule.bands * rule.band_rows
        )
        nonempty_rows = np.flatnonzero(sizes)
        band_keys = compute_band_keys(signatures, rule.bands)[nonempty_rows].ravel()
        buckets = group_into_lists(
            band_keys, nonempty_rows.repeat(rule.bands), len(chunk)
        )
        return {"size": sizes, "buckets": buckets}

    sketches = with_struct_fields(
        texts, map_chunks(sketch_chunk, "size bigint, buckets array<bigint>", "text")
    )
    return sketches.select(
        "id", F.unhex(F.sha2("text", 256)).alias("digest"), "size", "buckets"
    )


def _find_shared_buckets(
    sketches: DataFrame, rule: SimilarityRule, scratch_dir: str
) -> DataFrame:
    """Return one row per (document, bucket) pair for buckets with more than one member."""
    entries = sketches.select("id", "size", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("id").alias("leader"),
        F.ceil(F.sum(_document_cost()) / rule.block_shingles).alias("blocks"),
    )
    shared_buckets = materialize(buckets.where(F.col("members") > 1), scratch_dir)
    return materialize(
        attach(entries.drop("size"), shared_buckets, "bucket", "inner"), scratch_dir
    )


def _select_largest_buckets(members: DataFrame) -> DataFrame:
    """Assign each document to a block of its largest bucket; ``leader`` connects the blocks."""
    largest = F.max(F.struct("members", "bucket", "leader", "blocks")).alias("largest")
    buckets = members.groupBy("id").agg(largest).select("id", "largest.*")
    return buckets.select(
        "id", "leader", F.xxhash64("bucket", assign_block("blocks")).alias("tile")
    )


def _find_mixed_bucket_members(
    members: DataFrame, clusters: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return documents that share a bucket with another cluster, each with its ``class_id``."""
    labeled = attach(members.select("id", "bucket"), clusters, "id")
    labeled = labeled.withColumn("class_id", F.coalesce("class_id", "id"))
    buckets = labeled.groupBy("bucket").agg(_has_multiple_clusters().alias("is_mixed"))
    mixed_buckets = materialize(buckets.where("is_mixed").select("bucket"), scratch_dir)
    unresolved = attach(labeled, mixed_buckets, "bucket", "left_semi").select(
        "id", "class_id"
    )
    return materialize(unresolved.distinct(), scratch_dir)


def _build_candidate_groups(
    texts: DataFrame, rule: SimilarityRule, scratch_dir: str
) -> DataFrame:
    """Group documents so that every possible cross-cluster edge falls within one ``group``.

    Uses prefix filtering. With each document's elements ranked from most to least frequent, two
    similar documents overlap so much that their rarest shared element ranks near the end of both,
    and even nearer the end of the smaller document.
    """

    def explode_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_indices, elements = _expand_weighted_shingles(chunk["text"], rule)
            doc_keys = chunk.select(["id", "class_id"]).take(doc_indices)
            with_size = doc_keys.append_column(
                "size", pa.array(np.bincount(doc_indices)[doc_indices])
            )
            yield with_size.append_column("strip", pa.array(elements.view(np.int64)))

    def rank_reaches(fraction: float) -> Column:
        return F.col("place") >= fraction * F.col("size") - 1e-6

    schema = "id bigint, class_id bigint, size bigint, strip bigint"
    elements = materialize(texts.mapInArrow(explode_elements, schema), scratch_dir)
    shared_elements = materialize(
        elements.groupBy("strip").count().where(F.col("count") > 1), scratch_dir
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "strip")
    )
    ranked = attach(elements, shared_elements, "strip", "inner").withColumn(
        "place", rank
    )
    rare_elements = materialize(
        ranked.where(rank_reaches(rule.min_similarity)).drop("count"), scratch_dir
    )

    in_short_prefix = rank_reaches(2 * rule.min_similarity / (1 + rule.min_similarity))
    element_stats = rare_elements.groupBy("strip").agg(
        F.min("id").alias("anchor"),
        (_has_multiple_clusters() & F.bool_or(in_short_prefix)).alias("is_open"),
    )
    anchors = materialize(
        element_stats.where("is_open").select("strip", "anchor"), scratch_dir
    )
    edges = attach(rare_elements, anchors, "strip", "inner").select(
        "id", "class_id", "size", "anchor"
    )
    edges = materialize(edges.distinct(), scratch_dir)
    groups = assign_component_ids(edges.select("id", "anchor"), scratch_dir).toDF(
        "id", "group"
    )
    return materialize(
        attach(edges.drop("anchor").distinct(), groups, "id"), scratch_dir
    )


def _build_similarity_edges(
    tile_members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Build edges that preserve the connected components of each tile's exact similarity graph."""

    def build_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
        ids = tile["id"].to_numpy()
        root_ids = ids[
            find_local_roots(_compute_jaccard_matrix(tile, rule) >= rule.min_similarity)
        ]
        return pa.record_batch({"id": ids, "leader": root_ids}).filter(ids != root_ids)

    return map_groups(
        tile_members.join(texts, "id"),
        ["tile"],
        build_edges,
        "id bigint, leader bigint",
    )


def _compute_jaccard_matrix(tile: pa.RecordBatch, rule: SimilarityRule) -> np.ndarray:
    parts, row_offset = [], 0
    for chunk in iter_text_chunks([tile]):
        doc_indices, elements = _expand_weighted_shingles(chunk["text"], rule)
        parts.append((doc_indices + row_offset, elements))
        row_offset += len(chunk)
    doc_indices, elements = map(np.concatenate, zip(*parts))
    sizes = np.bincount(doc_indices, minlength=len(tile))

    element_codes, _ = pd.factorize(elements)
    is_shared = np.bincount(element_codes) > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[element_codes]
    num_shared = np.count_nonzero(is_shared)
    width = max(min(_CELLS_PER_PRODUCT // len(tile), num_shared), 1)
    overlaps = np.zeros((len(tile), len(tile)))
    for start in range(0, num_shared, width):
        in_slice = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(tile), width), np.float32)
        incidence[doc_indices[in_slice], columns[in_slice] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _expand_weighted_shingles(
    texts: pa.Array, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices, _, _, hashes = find_words(texts).windows(rule.shingle_words)
    packed_keys = (
        doc_indices.view(np.uint64) << _SHINGLE_BITS
        | mix64(hashes) >> 64 - _SHINGLE_BITS
    )
    packed_keys, weights = np.unique(packed_keys, return_counts=True)
    shingles = packed_keys & (1 << _SHINGLE_BITS) - 1
    return expand_weighted_elements(
        (packed_keys >> _SHINGLE_BITS).view(np.int64), shingles, weights
    )


def _document_cost() -> Column:
    return F.col("size") + _DOCUMENT_OVERHEAD


def _has_multiple_clusters() -> Column:
    return F.min("class_id") < F.max("class_id")
