"""Score document quality from a small labelled set using co-training.

One logistic classifier uses text features and another uses page metadata (Blum and Mitchell, 1998).
In each round both score every unlabelled document, and each trains on the other's high-confidence
pseudo-labels. A separate labelled set is used to calibrate and blend the two, so an uninformative
view is rarely confident and gets little weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import binary_to_matrix
from riskloom.llm.frames import attach, deduplicate_by_id, with_struct_fields
from riskloom.llm.quality_views import VIEW_WIDTHS, extract_features
from riskloom.llm.segments import SEGMENT_SCHEMA, as_segments, combine_segments
from riskloom.llm.summed_logistic import (
    NewtonSolver,
    compute_logistic_sums,
    sums_length,
)
from riskloom.sources.folders import materialize, scratch_folder


@dataclass(frozen=True)
class CoTrainingPlan:
    """Co-training settings. At most ``max_labelled`` labelled rows are sampled by hash for fitting.

    A fifth of the labelled rows is held out first, and a quarter of the sample is used for
    calibration. In each of the ``exchanges`` rounds, a view's predictions at or above ``confidence``
    become pseudo-labels. Every unlabelled row is rescored, so they replace the previous round's.
    """

    categories: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 3
    confidence: float = 0.95
    ridge: float = 30.0
    seed: int = 0


@dataclass(frozen=True)
class LinearModel:
    """A linear model that outputs logits."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, their ``blend``, and per-view pseudo-label counts (``taught``)."""

    views: dict[str, LinearModel]
    blend: LinearModel
    taught: dict[str, int]


def score_quality(
    docs: DataFrame, labels: DataFrame, plan: CoTrainingPlan = CoTrainingPlan()
) -> DataFrame:
    """Return per-view and blended probabilities of good quality for each row of ``docs``.

    The output has only ``doc_id``, ``held_out`` (labelled but excluded from training),
    ``content_score``, ``metadata_score``, ``quality_score`` and ``kept`` (``quality_score >= 0.5``).
    Texts are read in full, null text is treated as empty, and a null category is a distinct value.
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null and conflicting labels are ignored, and
    with no labels every score is 0.5. Duplicate rows are all scored but are deduplicated for
    training. Empty input returns an empty DataFrame.
    """
    with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        featurized = featurize_documents(docs, labels, plan, scratch_dir)
        scored = with_struct_fields(
            featurized, _predict_scores(co_train(featurized, plan))
        )
        score_cols = [f"{name}_score" for name in (*VIEW_WIDTHS, "quality")]
        meets_threshold = (F.col("quality_score") >= 0.5).alias("kept")
        return materialize(
            scored.select("doc_id", "held_out", *score_cols, meets_threshold)
        )


def featurize_documents(
    docs: DataFrame, labels: DataFrame, plan: CoTrainingPlan, output_dir: str
) -> DataFrame:
    """Materialize each document's two views, ``label`` and random ``draw`` under ``output_dir``."""
    is_positive = F.col("quality").cast("int") > 0
    doc_labels = labels.groupBy("doc_id").agg(
        F.when(F.min(is_positive) == F.max(is_positive), F.min(is_positive)).alias(
            "label"
        )
    )
    draw = F.xxhash64(F.lit(plan.seed), "doc_id", "text") / 2.0**64 + 0.5
    views = docs.select(
        "doc_id", draw.alias("draw"), extract_features(plan.categories).alias("views")
    )
    labelled = attach(views, materialize(doc_labels.dropna(), output_dir), "doc_id")
    is_held_out = F.col("label").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    )
    featurized = labelled.select(
        "doc_id", "draw", "views.*", "label", is_held_out.alias("held_out")
    )
    return materialize(featurized, output_dir)


def co_train(featurized: DataFrame, plan: CoTrainingPlan) -> QualityModel:
    """Fit both views on the labelled rows, then refit after each round of pseudo-labelling."""
    labelled = featurized.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    sample = _sample_rows(labelled, plan.max_labelled)
    calibration = sample[: len(sample) // 4]
    training = sample[len(sample) // 4 :]
    base_models = {
        view: fit_logistic(
            _to_feature_matrix(training, view), _to_label_array(training), plan.ridge
        )
        for view in VIEW_WIDTHS
    }
    model = _calibrate_model(base_models, calibration, dict.fromkeys(VIEW_WIDTHS, 0))

    dedup_key = F.xxhash64("draw", *VIEW_WIDTHS).alias("key")
    candidates = featurized.filter(F.col("label").isNull()).select(
        dedup_key, *VIEW_WIDTHS
    )
    with scratch_folder(featurized.sparkSession, "co-training") as scratch_dir:
        unlabelled = materialize(
            deduplicate_by_id(candidates, "key", "metadata").drop("key"), scratch_dir
        )
        for _ in range(plan.exchanges):
            base_models, pseudo_label_counts = _fit_with_pseudo_labels(
                unlabelled, training, model, base_models, plan
            )
            model = _calibrate_model(base_models, calibration, pseudo_label_counts)
    return model


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit a ridge logistic regression on standardized features using Newton's method.

    Targets are smoothed (Platt, 1999), so the weights stay finite for any label set, even an empty one.
    """
    if not len(features):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    num_pos = labels.sum()
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design = np.ones((len(features), features.shape[1] + 1), np.float32)
    design[:, 1:] = features
    means = features.mean(axis=0)
    design[:, 1:] -= means
    scales = np.sqrt(np.einsum("ij,ij->j", design, design)[1:] / len(design) + 1)
    design[:, 1:] /= scales

    penalty = np.append(1e-3, np.full(len(means), ridge))
    weights = np.zeros(len(penalty))
    for _ in range(25):
        probs = _sigmoid(design @ weights.astype(np.float32))
        gradient = (probs - targets).astype(np.float32) @ design + penalty * weights
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        newton_step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        weights -= newton_step
        if newton_step @ gradient < 1e-3:
            break
    unscaled_weights = weights[1:] / scales
    return LinearModel(unscaled_weights, weights[0] - means @ unscaled_weights)


def _calibrate_model(
    base_models: dict[str, LinearModel],
    calibration: pa.Table,
    pseudo_label_counts: dict[str, int],
) -> QualityModel:
    calibrated = {}
    for view, model in base_models.items():
        calibrator = fit_logistic(
            model(_to_feature_matrix(calibration, view))[:, None],
            _to_label_array(calibration),
            0.1,
        )
        calibrated[view] = LinearModel(
            model.weights * calibrator.weights, calibrator(np.array([model.bias]))
        )
    logits = np.column_stack(
        [
            model(_to_feature_matrix(calibration, view))
            for view, model in calibrated.items()
        ]
    )
    return QualityModel(
        calibrated,
        fit_logistic(logits, _to_label_array(calibration), 0.1),
        pseudo_label_counts,
    )


def _fit_with_pseudo_labels(
    unlabelled: DataFrame,
    training: pa.Table,
    teacher: QualityModel,
    initial_models: dict[str, LinearModel],
    plan: CoTrainingPlan,
) -> tuple[dict[str, LinearModel], dict[str, int]]:
    """Fit each view on ``training`` plus the other view's pseudo-labels, and count the pseudo-labels."""
    solvers = {
        view: NewtonSolver(np.append(model.bias, model.weights), plan.ridge)
        for view, model in initial_models.items()
    }
    while weights_by_view := {
        view: solver.weights for view, solver in solvers.items() if not solver.is_done
    }:
        for view, pseudo_sums in _aggregate_pseudo_label_sums(
            unlabelled, teacher, weights_by_view, plan.confidence
        ).items():
            labelled_sums = compute_logistic_sums(
                _to_feature_matrix(training, view),
                _to_label_array(training),
                weights_by_view[view],
            )
            solvers[view].step(pseudo_sums + labelled_sums)
    base_models = {
        view: LinearModel(solver.weights[1:], solver.weights[0])
        for view, solver in solvers.items()
    }
    return base_models, {
        view: solver.rows - len(training) for view, solver in solvers.items()
    }


def _aggregate_pseudo_label_sums(
    unlabelled: DataFrame,
    teacher: QualityModel,
    weights_by_view: dict[str, np.ndarray],
    confidence: float,
) -> dict[str, np.ndarray]:
    """Aggregate each view's logistic sums over its pseudo-labelled rows at the given weights."""
    end_offsets = np.cumsum(
        [sums_length(len(weights)) for weights in weights_by_view.values()]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1], np.int64)
        for table in map(pa.table, batches):
            features = {view: _to_feature_matrix(table, view) for view in VIEW_WIDTHS}
            pseudo_labels = _assign_pseudo_labels(features, teacher, confidence)
            for (view, weights), total in zip(
                weights_by_view.items(), np.split(totals, end_offsets[:-1])
            ):
                mask, labels = pseudo_labels[view]
                total += compute_logistic_sums(
                    features[view][mask], labels[mask], weights
                )
        yield as_segments(totals)

    num_partitions = unlabelled.sparkSession.sparkContext.defaultParallelism
    segments = unlabelled.coalesce(num_partitions).mapInArrow(
        aggregate_partition, SEGMENT_SCHEMA
    )
    sums = combine_segments(segments, np.int64, int(end_offsets[-1]), np.add)
    return dict(zip(weights_by_view, np.split(sums, end_offsets[:-1])))


def _assign_pseudo_labels(
    features: dict[str, np.ndarray], teacher: QualityModel, confidence: float
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return, for each view, the other view's high-confidence mask and predicted labels.

    Rows on which the two views confidently disagree are excluded from the mask.
    """
    scores = np.array(
        [_sigmoid(teacher.views[view](features[view])) for view in features]
    ).round(9)
    is_positive = scores >= confidence
    is_negative = 1 - scores >= confidence
    is_confident = (is_positive | is_negative) & ~(
        is_positive.any(axis=0) & is_negative.any(axis=0)
    )
    return dict(zip(reversed(features), zip(is_confident, scores > 0.5)))


def _sample_rows(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``draw``.

    A cutoff estimated from the row count means only slightly more than ``max_rows`` reach the driver.
    """
    candidates = df.filter(
        F.col("draw") < (max_rows + 5 * math.sqrt(max_rows)) / max(df.count(), 1)
    )
    sample = candidates.select("draw", "label", *VIEW_WIDTHS).distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("metadata", "ascending")])[:max_rows]


def _predict_scores(model: QualityModel) -> Column:
    @F.arrow_udf("content_score double, metadata_score double, quality_score double")
    def predict(content: pa.Array, metadata: pa.Array) -> pa.Array:
        table = pa.table({"content": content, "metadata": metadata})
        logits = {
            view: view_model(_to_feature_matrix(table, view))
            for view, view_model in model.views.items()
        }
        logits["quality"] = model.blend(np.column_stack(list(logits.values())))
        scores = {
            f"{name}_score": _sigmoid(values).round(9)
            for name, values in logits.items()
        }
        return pa.record_batch(scores).to_struct_array()

    return predict.asNondeterministic()(*VIEW_WIDTHS)


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return binary_to_matrix(table[view].combine_chunks(), np.uint8, VIEW_WIDTHS[view])


def _to_label_array(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(bool)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
