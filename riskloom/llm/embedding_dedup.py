"""Near-duplicate detection for embeddings, keeping one vector per connected component.

Random-hyperplane locality-sensitive hashing (LSH) assigns the vectors' binary codes to buckets in
several hash tables. Within a bucket, cosine similarity is estimated from the codes. Full vectors
are fetched and compared in double precision only for pairs whose confidence bound reaches the
threshold. Each tile emits a link count and one edge per vector rather than every matching pair.

Exact duplicates are collapsed into one vector. Vectors within half the threshold angle of a cluster
pivot form a clique: they are all linked, so their links are counted without pairwise comparison.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_groups
from riskloom.llm.frames import attach, join_lookup, deduplicate_by_id
from riskloom.llm.links import (
    find_exact_duplicates,
    find_local_roots,
    assign_component_ids,
)
from riskloom.llm.rotation_codes import (
    CODE_COLUMNS,
    CODE_SCHEMA,
    encode,
    may_reach_threshold,
    random_rotation,
)
from riskloom.llm.tiles import TILE_KEYS, assign_tiles
from riskloom.operators.joins import lookup_join
from riskloom.sources.folders import materialize, scratch_folder

_TILE_COLUMNS = (*TILE_KEYS, "dimensions")
_ASSIGNMENT_COLUMNS = (*_TILE_COLUMNS, "block", "id", "class_id", "copies")

# A bucket id stores the hyperplane signs in this many low bits and the table index above them.
_SIGN_BITS = 48

# Minimum size and shared code prefix length of a candidate clique. These only affect performance.
_MIN_CLUSTER_SIZE = 8
_CLUSTER_PREFIX_BITS = 40


@dataclass(frozen=True)
class CosineRule:
    """Settings for linking vectors. Pairs with similarity below ``min_cosine`` are never linked.

    The number of hash tables is chosen so that a pair at the threshold shares no bucket with
    probability ``miss_rate``; more similar pairs are missed far less often. A pair is verified
    exactly unless its estimate is more than ``deviations`` standard errors below the threshold.
    ``bucket_rows`` is the target size of buckets and blocks.
    """

    min_cosine: float = 0.9
    miss_rate: float = 1e-4
    deviations: float = 5.0
    bucket_rows: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The cosine and the miss rate must lie between 0 and 1.")

    def tables_and_planes(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table for ``num_vectors``."""
        num_planes = math.ceil(math.log2(max(num_vectors / self.bucket_rows, 1)))
        table_miss_rate = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_rate, table_miss_rate)) if num_planes else 1
        ), num_planes


def find_near_duplicate_vectors(
    vectors: DataFrame, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    ``n_links`` counts directly linked vectors, ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the row with that id. Identical vectors are linked. Null, empty
    and zero vectors, and those with a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Rows are deduplicated by id, keeping the smallest
    embedding. Rows with a null id are kept and have no component. Existing columns with the output
    names are overwritten, and empty input produces empty output.
    """
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    vec_id = F.col("vec_id").cast("bigint")
    valid_vectors = (
        vectors.select(vec_id.alias("id"), "embedding")
        .dropna()
        .filter(_is_finite_nonzero_vector())
    )
    with scratch_folder(vectors.sparkSession, "near-vectors") as scratch_dir:
        encoded = materialize(
            _encode_vectors(valid_vectors, vectors.count(), rule), scratch_dir
        )
        results = materialize(_find_linked_components(encoded, rule, scratch_dir))

    joined, result_column = join_lookup(vectors, vec_id, results)
    component_id = F.coalesce(F.col(result_column)["component_id"], vec_id)
    columns = {
        "n_links": F.zeroifnull(F.col(result_column)["n_links"]),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(vec_id),
    }
    return joined.withColumns(columns).drop(result_column)


def _is_finite_nonzero_vector() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _encode_vectors(
    vectors: DataFrame, num_vectors: int, rule: CosineRule
) -> DataFrame:
    """Add each vector's ``norm``, ``digest``, LSH ``buckets`` and binary codes."""
    num_tables, num_planes = rule.tables_and_planes(num_vectors)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(partial(random_rotation, seed=rule.seed))
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                rows = batch.filter(lengths == dimensions)
                values, norms, exponents = _to_scaled_float64(rows)
                rng = np.random.default_rng([rule.seed, dimensions, 1])
                signs = (
                    values @ rng.standard_normal((dimensions, num_tables * num_planes))
                    > 0
                )
                buckets = signs.reshape(len(rows), num_tables, num_planes) @ (
                    1 << np.arange(num_planes)
                )
                columns = {
                    "id": rows["id"],
                    "embedding": rows["embedding"],
                    "norm": np.ldexp(norms, exponents).ravel(),
                    "digest": [hashlib.sha256(vector).digest() for vector in values],
                    "buckets": list(buckets + (np.arange(num_tables) << _SIGN_BITS)),
                }
                yield pa.record_batch(
                    columns | encode(values / norms @ get_rotation(dimensions))
                )

    input_schema = (
        f"id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    )
    added_schema = f"norm double, digest binary, buckets array<bigint>, {CODE_SCHEMA}"
    return vectors.mapInArrow(encode_batches, f"{input_schema}, {added_schema}")


def _find_linked_components(
    encoded: DataFrame, rule: CosineRule, scratch_dir: str
) -> DataFrame:
    """Return each linked vector's ``id`` with a struct of its link count and component id."""
    duplicates = find_exact_duplicates(encoded, scratch_dir)
    annotated = attach(encoded, duplicates, "id").fillna({"copies": 1})
    unique_vectors = annotated.filter(F.col("id") == F.coalesce("original", "id"))
    cliques = materialize(_find_cliques(unique_vectors, rule, scratch_dir), scratch_dir)
    bucket_entries = attach(unique_vectors, cliques.drop("copies"), "id").select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.explode("buckets").alias("group"),
    )
    assignments = assign_tiles(bucket_entries, F.lit(1), rule.bucket_rows, scratch_dir)
    links = materialize(
        _compute_exact_links(
            _filter_candidates(assignments, rule).join(encoded, "id"), rule
        ),
        scratch_dir,
    )

    clique_sizes = materialize(
        cliques.groupBy("class_id").agg(F.sum("copies").alias("size")), scratch_dir
    )
    clique_links = (F.col("size") - F.col("copies")).alias("links")
    links = links.union(
        attach(cliques, clique_sizes, "class_id").select("id", clique_links, "class_id")
    )
    link_counts = links.groupBy(F.col("id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    edges = links.select("id", "leader").union(duplicates.select("id", "original"))
    n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
    result = F.struct(n_links.alias("n_links"), F.col("class_id").alias("component_id"))
    return (
        attach(assign_component_ids(edges, scratch_dir), duplicates, "id")
        .withColumn("original", F.coalesce("original", "id"))
        .transform(attach, materialize(link_counts, scratch_dir), "original")
        .select("id", result.alias("result"))
    )


def _find_cliques(
    unique_vectors: DataFrame, rule: CosineRule, scratch_dir: str
) -> DataFrame:
    """Return vectors within half the threshold angle of their candidate pivot (``class_id``)."""
    candidates = _propose_pivots(unique_vectors, rule, scratch_dir)
    pivot = F.struct("embedding", "norm").alias("pivot")
    pivots = unique_vectors.select(F.col("id").alias("class_id"), pivot)
    pivots = attach(
        pivots, candidates.select("class_id").distinct(), "class_id", "left_semi"
    )

    def multiply_normalized(value: Column, pivot_value: Column) -> Column:
        return value / F.col("norm") * (pivot_value / F.col("pivot.norm"))

    products = F.zip_with("embedding", "pivot.embedding", multiply_normalized)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    members = attach(
        unique_vectors.select("id", "copies", "embedding", "norm"),
        candidates,
        "id",
        "inner",
    )
    return (
        lookup_join(members, pivots, "class_id", "inner", sized_by=candidates)
        .filter(cosine >= math.cos(math.acos(rule.min_cosine) / 2) + 1e-9)
        .select("id", "copies", "class_id")
    )


def _propose_pivots(
    unique_vectors: DataFrame, rule: CosineRule, scratch_dir: str
) -> DataFrame:
    """Assign candidate pivots to vectors near a dense cluster, using only their binary codes.

    Vectors that share a code prefix form a cluster, with the smallest id as its pivot. Each bucket
    selects the pivot of its largest cluster. Among its buckets' pivots, a vector is assigned the
    one with the largest cluster whose prefix is close to its own in Hamming distance.
    """
    prefix = F.conv(
        F.hex(F.substring("code", 1, _CLUSTER_PREFIX_BITS // 8)), 16, 10
    ).cast("bigint")
    vectors = unique_vectors.select("id", "buckets", prefix.alias("start"))
    clusters = vectors.groupBy("start").agg(
        F.count("*").alias("size"), F.min("id").alias("id")
    )
    clusters = materialize(
        clusters.filter(F.col("size") >= _MIN_CLUSTER_SIZE).drop("start"), scratch_dir
    )
    bucket_entries = vectors.select("id", "start", F.explode("buckets").alias("bucket"))
    largest_cluster = F.max(F.struct("size", "id", "start")).alias("crowd")
    bucket_pivots = (
        attach(bucket_entries, clusters, "id", "inner")
        .groupBy("bucket")
        .agg(largest_cluster)
    )
    hamming_fraction = (
        F.bit_count(F.col("start").bitwiseXOR(F.col("crowd.start")))
        / _CLUSTER_PREFIX_BITS
    )
    pivot_assignments = (
        attach(
            bucket_entries, materialize(bucket_pivots, scratch_dir), "bucket", "inner"
        )
        .filter(hamming_fraction <= 1.5 * math.acos(rule.min_cosine) / math.pi)
        .groupBy("id")
        .agg(F.max("crowd")["id"].alias("class_id"))
    )
    return materialize(pivot_assignments, scratch_dir)


def _filter_candidates(assignments: DataFrame, rule: CosineRule) -> DataFrame:
    """Keep the assignments of vectors that may have a link in the tile. Shuffles only codes."""

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        return _find_candidate_pairs(tile, rule)[0].select(_ASSIGNMENT_COLUMNS)

    schema = assignments.select(*_ASSIGNMENT_COLUMNS).schema.toNullable().toDDL()
    return map_groups(
        assignments.select(*_ASSIGNMENT_COLUMNS, *CODE_COLUMNS),
        _TILE_COLUMNS,
        filter_tile,
        schema,
    )


def _compute_exact_links(assignments: DataFrame, rule: CosineRule) -> DataFrame:
    """Verify candidate pairs and return a link count and one edge per linked vector and tile."""

    def link_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        tile, pair_mask = _find_candidate_pairs(tile, rule)
        tile, pair_mask = _drop_unpaired_vectors(
            tile, pair_mask & _is_first_shared_bucket(tile)
        )
        if len(tile):
            values, norms, _ = _to_scaled_float64(tile)
            pair_mask &= values @ values.T / (norms * norms.T) >= rule.min_cosine
        tile, pair_mask = _drop_unpaired_vectors(tile, pair_mask | pair_mask.T)
        ids = tile["id"].to_numpy()
        link_counts = pair_mask @ tile["copies"].to_numpy()
        return pa.record_batch(
            {
                "id": ids,
                "links": link_counts,
                "leader": ids[find_local_roots(pair_mask)],
            }
        )

    tile_inputs = assignments.select(
        *_ASSIGNMENT_COLUMNS, *CODE_COLUMNS, "embedding", "buckets"
    )
    return map_groups(
        tile_inputs, _TILE_COLUMNS, link_tile, "id bigint, links bigint, leader bigint"
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, rule: CosineRule
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the vectors in pairs the codes cannot rule out, and a mask marking each pair once."""
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    rows, columns = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in TILE_KEYS[1:]
    )
    if not (len(rows) and len(columns)):
        return tile[:0], np.zeros((0, 0), bool)
    is_candidate = may_reach_threshold(
        rule.min_cosine, tile.take(rows), tile.take(columns), rule.deviations
    )
    row_indices, column_indices = np.divmod(np.flatnonzero(is_candidate), len(columns))
    left = rows[row_indices]
    right = columns[column_indices]

    cliques = tile["class_id"].dictionary_encode().indices.fill_null(-1).to_numpy()
    needs_comparison = (cliques[left] != cliques[right]) | (cliques[left] < 0)
    needs_comparison &= (blocks[left] < blocks[right]) | (ids[left] < ids[right])
    pair_mask = np.zeros((len(tile), len(tile)), bool)
    pair_mask[left[needs_comparison], right[needs_comparison]] = True
    return _drop_unpaired_vectors(tile, pair_mask)


def _is_first_shared_bucket(tile: pa.RecordBatch) -> np.ndarray:
    """Mark pairs that share no bucket in an earlier hash table, so each pair is counted once."""
    is_first = np.ones((len(tile), len(tile)), bool)
    if len(tile):
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
        for earlier_buckets in buckets.T[
            : tile["group"][0].as_py() >> _SIGN_BITS
        ].copy():
            is_first &= earlier_buckets[:, None] != earlier_buckets
    return is_first


def _drop_unpaired_vectors(
    tile: pa.RecordBatch, pair_mask: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Drop unpaired vectors from both the tile and the pair mask."""
    paired_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    return tile.take(paired_indices), pair_mask[paired_indices][:, paired_indices]


def _to_scaled_float64(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return values, norms and exponents, scaling by powers of two so squares cannot overflow."""
    values = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponents)
    return values, np.linalg.norm(values, axis=1, keepdims=True), exponents
