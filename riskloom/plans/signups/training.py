"""Training, evaluating and saving the signup-fraud models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.classification import classifier_metrics
from riskloom.operators.shaping import union_by_name
from riskloom.operators.splitting import Split, split_by_class
from riskloom.operators.trees import (
    DEFAULT_BUDGET,
    FitBudget,
    Learner,
    TreeModel,
    fit_trees,
)
from riskloom.plans.signups.features import MODEL_FEATURES, signup_features
from riskloom.plans.signups.watchlists import DEFAULT_WATCHLISTS, Watchlists
from riskloom.session import cached, run_concurrently
from riskloom.sources.literals import create_local_dataframe
from riskloom.sources.models import ModelStore

PRIMARY = "primary"
CHALLENGER = "challenger"

_HOLDOUT_SPLITS = ("validation", "test")
_METRICS_REQUIRING_ROWS = ("roc_auc", "average_precision", "optimal_threshold")


@dataclass(frozen=True)
class TrainingSettings:
    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_leaf_rows: int = 20
    seed: int = 42
    budget: FitBudget = DEFAULT_BUDGET
    lists: Watchlists = DEFAULT_WATCHLISTS

    def learner(self, model_name: str) -> Learner:
        """Build a GBT classifier for the primary model or a random forest for the challenger."""
        common_params = {
            "maxDepth": self.depth,
            "subsamplingRate": self.row_sample,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }
        if model_name == CHALLENGER:
            return RandomForestClassifier(numTrees=self.trees, **common_params)
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            featureSubsetStrategy=str(self.feature_sample),
            **common_params,
        )


DEFAULT_SETTINGS = TrainingSettings()


def fit_models(
    signups: DataFrame,
    model_names: Sequence[str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> tuple[dict[str, TreeModel], Split]:
    """Split the labelled signups and fit the named models on the training set only."""
    features = signup_features(signups, settings.lists)
    examples = features.select("user_id", *MODEL_FEATURES, "is_fraud")
    split = split_by_class(examples, "user_id", "is_fraud", seed=settings.seed)
    fit_args = (split.part("train"), split.training_rows, MODEL_FEATURES, "is_fraud")
    # Fit sequentially: boosting tasks stay on the executors that first cache their partitions, so
    # uneven placement caused by a concurrent fit would slow every iteration.
    models = {
        name: fit_trees(settings.learner(name), *fit_args, settings.budget)
        for name in model_names
    }
    return models, split


def evaluate_models(models: dict[str, TreeModel], split: Split) -> DataFrame:
    """Compute classification metrics for each model on each holdout split."""
    spark = split.rows.sparkSession
    group_keys = ["model_name", "split"]
    scores = union_by_name(
        model.score(split.part(*_HOLDOUT_SPLITS), "score").select(
            F.lit(name).alias("model_name"),
            "split",
            "score",
            F.col("is_fraud").alias("label"),
        )
        for name, model in models.items()
    )
    model_split_pairs = [
        (name, split_name) for name in models for split_name in _HOLDOUT_SPLITS
    ]
    expected_groups = create_local_dataframe(
        spark, model_split_pairs, "model_name string, split string"
    )
    with cached(scores):
        metrics = expected_groups.join(
            classifier_metrics(scores, group_keys), group_keys, "left"
        )
        metrics = metrics.fillna(0, metrics.drop(*_METRICS_REQUIRING_ROWS).columns)
        return create_local_dataframe(
            spark, metrics.collect(), metrics.schema
        ).coalesce(1)


def train_and_save(
    signups: DataFrame,
    store: ModelStore,
    model_names: Sequence[str] = (PRIMARY, CHALLENGER),
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a new version of each named model and return the test set metrics.

    The model with the highest ROC-AUC is marked ``recommended``; ties go to the challenger.
    """
    models, split = fit_models(signups, model_names, settings)
    metrics = evaluate_models(models, split)
    save_tasks = [
        partial(store.save, name, model, metrics.filter(F.col("model_name") == name))
        for name, model in models.items()
    ]
    run_concurrently(signups.sparkSession, save_tasks)
    rank_window = Window.orderBy(
        F.desc_nulls_last("roc_auc"), F.col("model_name") != CHALLENGER
    )
    test_metrics = metrics.filter(F.col("split") == "test").drop("split")
    return test_metrics.withColumn("recommended", F.row_number().over(rank_window) == 1)
