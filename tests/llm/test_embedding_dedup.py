import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import rotation_codes
from riskloom.llm.embedding_dedup import CosineRule, find_near_duplicate_vectors
from riskloom.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    preserves_conflicting_columns,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def create_embeddings_df(spark, rows, element_type="float"):
    return create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_cosine_estimates_are_unbiased_and_bound_prunes_dissimilar_pairs(cosine):
    left, orthogonal = np.random.default_rng(0).standard_normal((2, 2_000, 64))
    left = unit(left)
    orthogonal = unit(
        orthogonal - (orthogonal * left).sum(axis=1, keepdims=True) * left
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    rotation = rotation_codes.random_rotation(64, seed=0)
    encoded = [
        pa.record_batch(rotation_codes.encode(vectors @ rotation))
        for vectors in (left, right)
    ]
    estimates = rotation_codes.estimate_cosines(*encoded).diagonal()
    assert estimates.mean() == pytest.approx(cosine, abs=0.005)
    is_candidate = rotation_codes.may_reach_threshold(
        0.9, *encoded, deviations=5.0
    ).diagonal()
    assert set(is_candidate) == {cosine == 0.9}


@pytest.mark.usefixtures("huge_corpus")
@pytest.mark.parametrize(
    "bucket_rows", [1_024, 40], ids=["one tile", "many tables and blocks"]
)
def test_near_duplicates_match_all_pairs_comparison(spark, bucket_rows):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 32))
    noisy_vectors = centroids[rng.integers(0, 40, 400)] + rng.normal(0, 0.33, (400, 32))
    dense_cluster = centroids[0] + rng.normal(0, 0.05, (200, 32))
    vectors = np.float32(
        [*noisy_vectors, *dense_cluster, *noisy_vectors[:30], *[dense_cluster[0]] * 50]
    )
    unit_vectors = unit(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result = find_near_duplicate_vectors(
        embeddings_df, CosineRule(bucket_rows=bucket_rows)
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_edge_case_rows_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors),
        *[(20, [1e300, 0.0])] * 2,
        (21, [1e-300, 0.0]),
        (22, [0.9 + 1e-12, math.sqrt(0.19)]),
        (23, [0.9 - 1e-12, -math.sqrt(0.19)]),
        (24, [1.0, 0.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(create_embeddings_df(spark, rows, "double"), "kept")
    )
    assert collect_sorted_tuples(result, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]
    assert preserves_conflicting_columns(result.collect())


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect()
