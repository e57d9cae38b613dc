import math
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.batches import sanitize_text
from riskloom.llm.frames import BROADCAST_ROWS_SETTING
from riskloom.llm.pseudo_likelihood import (
    TrainingPlan,
    score_documents,
    train_masked_model,
)
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.window_network import WindowNetwork
from riskloom.llm.words import find_words
from riskloom.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

NETWORK = WindowNetwork(embedding_size=8, hidden_size=16, groups=6)
PLAN = TrainingPlan(
    NETWORK, mask_rate=1.0, steps=2, shard_examples=3_000, batch_size=32
)


def pairs(seed, count=30):
    """Generate random pairs like ``a3 b3`` whose first token is predictable only from right context."""
    return " ".join(
        f"a{number} b{number}" for number in Random(seed).choices(range(8), k=count)
    )


@pytest.fixture(scope="module")
def lessons(spark):
    return documents(
        spark, [(None, None), *[(seed, pairs(seed)) for seed in range(300)]]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_masked_model(lessons, PLAN)


def random_weights():
    size = len(NETWORK.initial_weights(np.ones(NETWORK.symbols), 0))
    return np.random.default_rng(0).normal(0, 0.5, size)


def test_symbol_probabilities_sum_to_one():
    examples = np.uint16([[3, 36, 7, 7, symbol] for symbol in range(NETWORK.symbols)])
    assert np.exp(
        NETWORK.log_probabilities(random_weights(), examples)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    weights = random_weights()
    examples = np.random.default_rng(1).integers(0, NETWORK.symbols, (50, 5), np.uint16)
    gradient = NETWORK.gradient(weights, examples)
    for i in range(0, len(weights), 7):
        step = 1e-5 * (np.arange(len(weights)) == i)
        forward, backward = (
            NETWORK.log_probabilities(weights + sign * step, examples)
            for sign in (1, -1)
        )
        assert gradient[i] == pytest.approx(
            (backward - forward).mean() / 2e-5, abs=1e-6
        )


def test_held_out_tokens_are_predicted_from_bidirectional_context(spark, model):
    shuffled = " ".join(Random(0).sample(pairs(999).split(), 60))
    docs = documents(spark, [(1, pairs(999)), (2, shuffled)])
    perplexity = collect_as_dict(score_documents(docs, model), "doc_id", "perplexity")
    # With unidirectional context, every other token is a 1-in-8 guess, giving perplexity sqrt(8).
    assert perplexity[1] < 1.5 < math.sqrt(8) < 16 < perplexity[2]


def test_log_likelihood_is_summed_over_all_tokens(spark, model):
    text = "A1 b1 unheard a2"
    hashes = find_words(pa.array([text])).hashes.view(np.int64)
    symbols = model.alphabet.symbols(hashes)
    counts = model.lexicon.reindex(hashes, fill_value=1)
    padding = [NETWORK.symbols] * 2
    padded_symbols = [*padding, *symbols, *padding]
    examples = np.uint16(
        [[padded_symbols[i + offset] for offset in (0, 1, 3, 4, 2)] for i in range(4)]
    )
    expected = NETWORK.log_probabilities(model.weights, examples).sum()
    expected += np.log(counts / model.symbol_counts[symbols]).sum()
    docs = documents(spark, [(0, "b7"), (1, text), (2, "a7")]).coalesce(1)
    actual = collect_as_dict(score_documents(docs, model), "doc_id", "log_likelihood")
    assert actual[1] == pytest.approx(expected, abs=1e-4)


def test_training_is_independent_of_partitioning(spark, lessons, model):
    with session_settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        retrained_model = train_masked_model(lessons.repartition(5), PLAN)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_lexicon_is_bounded_and_token_probabilities_sum_to_one_per_symbol(
    spark, sample_dir
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    model = train_masked_model(
        docs, replace(PLAN, max_tokens=500, steps=1, mask_rate=0)
    )
    assert 300 < len(model.lexicon) <= 500

    texts = docs.select(sanitize_text()).toArrow()["text"].combine_chunks()
    hashes = find_words(texts, punctuation=True).hashes.view(np.int64)
    tokens, counts = np.unique(hashes, return_counts=True)
    stored_counts = sorted([*model.lexicon.items(), *map(tuple, model.tail.collect())])
    assert stored_counts == list(zip(tokens[counts > 1], counts[counts > 1]))
    pseudocounts = np.isin(range(NETWORK.symbols), model.alphabet.shared)
    observed_counts = np.bincount(model.alphabet.symbols(tokens), counts)
    assert np.array_equal(observed_counts + pseudocounts, model.symbol_counts)


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_scores_are_independent_of_lexicon_size(spark, broadcast_rows):
    texts = [" ".join([f"w{i}"] * (i + 1)) for i in range(60)]
    rows = [
        *enumerate(texts),
        (-1, "w9"),
        (-2, "once"),
        *[(-3, "w3 w3 w59")] * 2,
        (None, None),
    ]
    docs = documents(spark, rows)

    def train_and_score(max_tokens):
        trained_model = train_masked_model(
            docs, replace(PLAN, max_tokens=max_tokens, steps=1)
        )
        scored_rows = score_documents(
            with_conflicting_columns(docs, "key"), trained_model
        ).collect()
        assert len(trained_model.lexicon) <= max_tokens and len(scored_rows) == len(
            rows
        )
        assert preserves_conflicting_columns(scored_rows)
        return {row.doc_id: row.log_likelihood for row in scored_rows}

    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert train_and_score(10) == pytest.approx(train_and_score(1_000), abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    rows = [(None, None), (1, " \n"), (2, "a1"), (2, "a1"), (3, pairs(0, 200_000))]
    scored_rows = score_documents(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), model
    ).collect()
    assert [row.n_tokens for row in scored_rows] == [0, 0, 1, 1, 400_000]
    assert [(row.log_likelihood, row.perplexity) for row in scored_rows[:2]] == [
        (0, None)
    ] * 2
    assert scored_rows[2].perplexity == pytest.approx(
        scored_rows[3].perplexity, rel=1e-4
    )
    assert scored_rows[4].perplexity < 1.5 and preserves_conflicting_columns(
        scored_rows
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    empty_docs = documents(spark, [])
    untrained_model = train_masked_model(empty_docs, PLAN)
    assert not score_documents(empty_docs, untrained_model).collect()
    assert (
        score_documents(documents(spark, [(1, "word")]), untrained_model)
        .first()
        .perplexity
        > 1
    )
