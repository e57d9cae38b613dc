"""Versioned storage for Spark ML models, with one timestamped directory per version."""

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from riskloom.clock import utc_now
from riskloom.operators.trees import TreeModel
from riskloom.sources.files import append_json_lines, write_csv
from riskloom.sources.folders import list_child_names, create_marker, path_exists
from riskloom.sources.warehouse import Warehouse

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class ModelStore:
    """Stores model versions in a warehouse's ``models`` directory.

    Each version contains ``model`` (the fitted stages, the first of which lists the features),
    ``importances`` (CSV) and, if the model was evaluated, ``metrics`` (JSON).
    """

    warehouse: Warehouse

    def path(self, version: str, artifact: str) -> str:
        return self.warehouse.path(f"models/{version}/{artifact}")

    def save(
        self, name: str, model: TreeModel, metrics_df: DataFrame | None = None
    ) -> str:
        """Save a new version of ``name`` and return its id. It is visible only once complete."""
        spark = self.warehouse.spark
        version = f"{name}_{utc_now():%Y%m%d_%H%M%S_%f}"
        model.stages.save(self.path(version, "model"))
        write_csv(model.importances(spark), self.path(version, "importances"))
        if metrics_df is not None:
            append_json_lines(metrics_df, self.path(version, "metrics"))
        create_marker(spark, self.path(version, _COMPLETE))
        return version

    def newest(self, *names: str) -> str | None:
        """Return the latest complete version of the first model in ``names`` that has one."""
        spark = self.warehouse.spark
        versions = list_child_names(spark, self.warehouse.path("models"))
        for name in names:
            for version in reversed(versions):
                name_match = re.fullmatch(rf"{re.escape(name)}_[0-9_]+", version)
                if name_match and path_exists(spark, self.path(version, _COMPLETE)):
                    return version
        return None

    def load(self, version: str) -> TreeModel:
        return TreeModel(PipelineModel.load(self.path(version, "model")))
