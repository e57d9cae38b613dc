from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs
from riskloom.llm.quality import (
    CoTrainingPlan,
    co_train,
    featurize_documents,
    fit_logistic,
    score_quality,
)
from riskloom.llm.summed_logistic import NewtonSolver, compute_logistic_sums
from riskloom.llm.tables import read_corpus_table
from riskloom.sources.literals import create_local_dataframe
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def farm_corpus(spark):
    """Synthetic one-word documents. Odd IDs come from a content farm with its own vocabulary.

    The 200 labeled documents cover only some of the words, but the source always predicts the label.
    """
    rng = Random(0)
    vocabularies = [
        ["".join(rng.choices("abcdefghijk", k=8)) for _ in range(80)] for _ in "gb"
    ]
    docs = documents(
        spark, [(i, rng.choice(vocabularies[i % 2])) for i in range(1_500)]
    )
    source = F.when(F.col("doc_id") % 2 == 1, "farm").otherwise("site")
    return docs.withColumn("source", source), labels(
        spark, [(i, 1 - i % 2) for i in range(200)]
    )


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 2))
    is_good = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [1, -0.5] - 2)))
    model = fit_logistic(features, is_good, ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -2], abs=0.1)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample_dir):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    scores = jobs.document_quality(spark, large_sample_dir)
    held_out = scores.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        scores.count()
        == read_corpus_table(spark, large_sample_dir, "documents").count()
    )
    assert (held_out.kept == held_out.quality).mean() > 0.97
    assert held_out.quality_score.mean() == pytest.approx(
        held_out.quality.mean(), abs=0.02
    )


def test_metadata_pseudo_labels_improve_text_classifier_on_unlabeled_words(farm_corpus):
    def compute_text_accuracy(num_rounds):
        scores = score_quality(
            *farm_corpus, CoTrainingPlan(exchanges=num_rounds, confidence=0.9)
        )
        is_correct = (F.col("content_score") > 0.5) == (F.col("doc_id") % 2 == 0)
        return scores.agg(F.avg(is_correct.cast("int"))).first()[0]

    assert compute_text_accuracy(0) < 0.85 < 0.97 < compute_text_accuracy(2)


def test_co_training_is_independent_of_partitioning(farm_corpus, tmp_path):
    plan = CoTrainingPlan(max_labelled=120, exchanges=1, confidence=0.8)
    features_df = featurize_documents(*farm_corpus, plan, str(tmp_path))
    baseline = co_train(features_df, plan)
    repartitioned = co_train(features_df.repartition(5), plan)
    assert 0 < min(baseline.taught.values()) and baseline.taught == repartitioned.taught
    assert np.array_equal(
        baseline.views["content"].weights, repartitioned.views["content"].weights
    )


def test_each_confident_pseudo_label_is_used_once(spark, farm_corpus, tmp_path):
    docs, labels_df = farm_corpus
    extra_docs = documents(spark, [(i, "unlisted") for i in range(2_000, 6_000)])
    extra_docs = extra_docs.withColumn("source", F.lit("farm"))
    plan = CoTrainingPlan(exchanges=1, confidence=0.9)
    features_df = featurize_documents(
        docs.union(extra_docs).union(extra_docs), labels_df, plan, str(tmp_path)
    )
    assert 5_200 < co_train(features_df, plan).taught["content"] <= 1_300 + 4_000


@pytest.mark.parametrize("start", [0, 0.01])
def test_fit_from_partial_sums_matches_full_batch_fit(start):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 256, (5_000, 3), np.uint8)
    is_good = features @ [0.03, -0.02, 0] + rng.logistic(size=5_000) > 1
    solver = NewtonSolver(np.full(4, start), 30)
    expected = fit_logistic(features, is_good, 30)
    while not solver.is_done:
        solver.step(
            sum(
                compute_logistic_sums(features[i::3], is_good[i::3], solver.weights)
                for i in range(3)
            )
        )
    assert solver.weights == pytest.approx([expected.bias, *expected.weights], abs=1e-5)


def test_handles_edge_case_rows(spark, farm_corpus):
    docs, labels_df = farm_corpus
    rows = [
        (None, None),
        (-1, ""),
        (-2, generate_text(1)),
        (-2, generate_text(1)),
        (-3, generate_text(2, 300_000)),
    ]
    edge_case_labels = labels(spark, [(None, 1), (-1, None), (-2, 0), (-2, 1), (0, 1)])
    corpus = with_conflicting_columns(
        docs.union(documents(spark, rows)), "label", "content", "quality"
    )
    scored_rows = score_quality(
        corpus, labels_df.union(edge_case_labels), CoTrainingPlan(exchanges=1)
    ).collect()
    assert len(scored_rows) == 1_505 and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert len({row for row in scored_rows if row.doc_id == -2}) == 1


def test_handles_empty_tables(spark):
    plan = CoTrainingPlan(exchanges=1)
    empty_labels = labels(spark, [])
    assert not score_quality(documents(spark, []), empty_labels, plan).collect()
    scores = score_quality(documents(spark, [(1, "text")]), empty_labels, plan)
    assert collect_sorted_tuples(scores, "quality_score", "kept") == [(0.5, True)]
