from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from riskloom.llm.darts import (
    EMPTY_RANK,
    compute_minhash_signatures,
    expand_weighted_elements,
)
from riskloom.llm.near_dedup import (
    SimilarityRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    plain_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def compute_signatures(*weighted_sets, num_hashes=4_096):
    entries = [
        (set_id, *entry)
        for set_id, weights in enumerate(weighted_sets)
        for entry in weights.items()
    ]
    set_ids, elements, weights = np.array(entries).T
    expanded_elements = expand_weighted_elements(
        set_ids, elements.astype(np.uint64), weights
    )
    return compute_minhash_signatures(
        *expanded_elements, len(weighted_sets), num_hashes
    )


def reference_duplicate_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = plain_words(text)
        starts = range(max(len(tokens) - 4, 1))
        shingles[doc_id] = Counter(tuple(tokens[start : start + 5]) for start in starts)
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if not a.keys().isdisjoint(b) and 5 * (a & b).total() >= 4 * (a | b).total()
    ]
    return reference_connected_components(shingles, edges)


def make_near_duplicate_corpus():
    """Generate groups of documents near the similarity threshold.

    Includes edited copies, a long chain of overlapping texts, and texts with a shared prefix.
    """
    rng, texts = Random(0), []
    for num_copies in (120, 30, 2, 2, 2):
        base_words = generate_words(rng, 100)
        for _ in range(num_copies):
            texts.append(list(base_words))
            for _ in range(rng.randint(1, 3)):
                texts[-1][rng.randrange(100)] = rng.choice(["x", "y"])
    chain_words = generate_words(rng, 400)
    shared_prefix = generate_words(rng, 60)
    texts += [chain_words[start : start + 60] for start in range(0, 300, 6)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(5, 30)) for _ in range(100)
    ]
    texts += [generate_words(rng, 40) for _ in range(30)] + texts[:20]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("one", "other", "similarity"),
    [
        ({1: 1}, {1: 4}, 0.25),
        ({1: 3, 2: 1}, {1: 1, 2: 3}, 1 / 3),
        (
            dict.fromkeys(range(90_000), 1),
            dict.fromkeys(range(10_000, 100_000), 1),
            0.8,
        ),
        ({1: 5}, {2: 5}, 0.0),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(
    one, other, similarity
):
    left_signature, right_signature = compute_signatures(one, other)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_union_signature_is_elementwise_minimum_of_subset_signatures():
    small_set = {1: 1}
    large_set = dict.fromkeys(range(2, 500), 2)
    *subset_signatures, union_signature, empty_signature = compute_signatures(
        small_set, large_set, small_set | large_set, {}
    )
    assert (
        np.array_equal(union_signature, np.minimum(*subset_signatures))
        and EMPTY_RANK not in subset_signatures[0]
    )
    assert set(empty_signature) == {EMPTY_RANK}


def test_clusters_match_all_pairs_comparison(spark):
    rows = make_near_duplicate_corpus()
    result = cluster_near_duplicates(documents(spark, rows))
    assert collect_as_dict(
        result, "doc_id", "class_id"
    ) == reference_duplicate_clusters(rows)


@pytest.mark.usefixtures("huge_corpus")
def test_splitting_buckets_into_blocks_preserves_clusters(spark):
    rows = make_near_duplicate_corpus()
    result = cluster_near_duplicates(
        documents(spark, rows), SimilarityRule(block_shingles=3_000)
    )
    assert collect_as_dict(
        result, "doc_id", "class_id"
    ) == reference_duplicate_clusters(rows)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 250_000)
    base_words = generate_text(2, 14).split()
    rows = [
        *[(None, "same")] * 2,
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Two words"),
        *[(5, "two, WORDS!")] * 2,
        (6, long_text),
        (7, f"{long_text} more"),
        (8, f"{long_text[: len(long_text) // 2]} {generate_text(3, 125_000)}"),
        (9, " ".join(base_words)),
        (10, " ".join(base_words[:12])),
        (11, " ".join(base_words[3:])),
    ]
    result = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "class_id")
    )
    expected_class_ids = [None, None, 1, 1, 3, 4, 4, 6, 6, 8, 9, 9, 11]
    assert collect_sorted_tuples(result, "doc_id", "class_id", "kept") == [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in zip([None, None, *range(1, 12)], expected_class_ids)
    ]
    assert preserves_conflicting_columns(result.drop("text").collect())


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(documents(spark, [])).collect()
