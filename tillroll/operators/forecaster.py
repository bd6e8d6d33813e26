"""Gradient-boosted models of daily category sales, trained with MLlib and saved by name and version."""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import measures as M
from tillroll.functions.errors import PREDICTED
from tillroll.operators.features import (
    SERIES_KEY,
    TARGET,
    category_code,
    fit_categories,
)
from tillroll.sources.files import Folder
from tillroll.sources.workspace import Workspace, checkpoint

logger = logging.getLogger(__name__)

SPLIT_CANDIDATES = (
    64  # bins per feature; MLlib's default of 32 is too coarse for heavy-tailed sales
)
TREES_PER_CHECKPOINT = (
    4  # trees built since the last checkpoint are serialized with every task
)
ROWS_PER_TASK = 100_000
MIN_TASKS = 2
FIRST_VERSION = "v1"

_VECTOR_COLUMN = "input_vector"
_DEFAULTS = "_defaults"


@dataclass(frozen=True)
class BoostingParams:
    """Model hyperparameters. ``colsample`` is the fraction of features considered at each node."""

    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float = 0.8
    colsample: float = 0.8
    min_leaf_rows: int = 1
    seed: int = 42

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=_VECTOR_COLUMN,
            labelCol=TARGET,
            predictionCol=PREDICTED,
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=SPLIT_CANDIDATES,
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=self.seed,
        )


def _assemble_features(
    rows: DataFrame, inputs: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Add the encoded category and the feature vector, imputing null features with 0."""
    imputed_cols = [f"{name}_or_zero" for name in inputs]
    encoded = rows.withColumn("category_encoded", category_code(categories)).selectExpr(
        "*",
        *(
            f"coalesce(double(`{name}`), 0) AS `{alias}`"
            for name, alias in zip(inputs, imputed_cols, strict=True)
        ),
    )
    return (
        VectorAssembler(inputCols=imputed_cols, outputCol=_VECTOR_COLUMN)
        .transform(encoded)
        .drop(*imputed_cols)
    )


@dataclass(frozen=True)
class Forecaster:
    """A trained model with the metadata needed for scoring: its ordered feature names and category encoding."""

    model: GBTRegressionModel
    inputs: Sequence[str]
    categories: Sequence[str]
    settings: BoostingParams
    metrics: dict[str, float | None] = field(default_factory=dict)
    trained_through: date | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``category_encoded`` and ``predicted_sales``."""
        return self.model.transform(
            _assemble_features(rows, self.inputs, self.categories)
        ).drop(_VECTOR_COLUMN)

    def first_trees(self, num_trees: int) -> Forecaster:
        """Return the model truncated to its first ``num_trees`` trees, as if training had stopped there."""
        if num_trees >= self.settings.n_estimators:
            return self
        java_model = self.model._java_obj
        trees = java_model.trees()[:num_trees]
        weights = java_model.treeWeights()[:num_trees]
        java_class = (
            SparkContext.getOrCreate()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
        )
        model = GBTRegressionModel(
            java_class(java_model.uid(), trees, weights, java_model.numFeatures())
        )
        model.setFeaturesCol(_VECTOR_COLUMN).setPredictionCol(PREDICTED).set(
            model.labelCol, TARGET
        )
        return replace(
            self, model=model, settings=replace(self.settings, n_estimators=num_trees)
        )

    def rmse_by_trees(self, rows: DataFrame) -> list[float]:
        """Compute the RMSE on ``rows`` after each boosting iteration, in a single pass."""
        vectors = _assemble_features(
            rows.dropna(subset=TARGET), self.inputs, self.categories
        )
        return [
            math.sqrt(mse)
            for mse in self.model.evaluateEachIteration(vectors, "squared")
        ]

    def warn_if_trained_on(self, rows: DataFrame) -> None:
        """Log a warning if the evaluation data overlaps the training period."""
        min_date = rows.agg(F.min("sales_date")).first()[0]
        if min_date and self.trained_through and min_date <= self.trained_through:
            logger.warning(
                "the model has seen %s to %s, so its errors there flatter it",
                min_date,
                self.trained_through,
            )

    def importances(self) -> list[tuple[str, float]]:
        """Return the normalized feature importances, sorted by descending importance and then by name."""
        scores = zip(
            self.inputs, self.model.featureImportances.toArray().tolist(), strict=True
        )
        return sorted(scores, key=lambda item: (-item[1], item[0]))


class TrainingSet:
    """Feature rows with a non-null target, encoded once so that multiple models can be fitted on the same data.

    Boosting makes one pass per tree level, so the rows are checkpointed in as few partitions as the row count
    requires, and in a deterministic order that makes seeded sampling reproducible.
    """

    def __init__(self, rows: DataFrame, inputs: Sequence[str]):
        rows = rows.dropna(subset=TARGET)
        self.inputs = list(inputs)
        self.size, self.last_day = rows.agg(M.rows(), F.max("sales_date")).first()
        if not self.size:
            raise ValueError("there is not enough sales history to train a model")
        self.categories = fit_categories(rows)
        num_partitions = max(MIN_TASKS, self.size // ROWS_PER_TASK)
        ordered = rows.repartition(num_partitions, *SERIES_KEY).sortWithinPartitions(
            SERIES_KEY
        )
        self.vectors = checkpoint(
            _assemble_features(ordered, inputs, self.categories).select(
                _VECTOR_COLUMN, TARGET
            )
        )

    def fit(self, settings: BoostingParams) -> Forecaster:
        model = settings.estimator().fit(self.vectors)
        return Forecaster(
            model,
            self.inputs,
            self.categories,
            settings,
            {"train_rows": self.size},
            self.last_day,
        )


def _last_training_date(card: dict) -> date | None:
    return (
        date.fromisoformat(card["trained_through"])
        if card.get("trained_through")
        else None
    )


class ModelStore:
    """Versioned storage for one named model in a workspace.

    A version is committed when its JSON model card (features, category encoding, hyperparameters, metrics and last
    training date) is published, after the model is saved. Versions are immutable unless saved with ``overwrite``,
    which adds a newer card. If no version is given, the default is used: the most recently set, or else the first.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.name = name
        self._folder = Folder(workspace.spark, workspace.path("models", name))

    def _cards(self, version: str) -> list[str]:
        return [name for name in self._folder.names(version) if name.endswith(".json")]

    def card(self, version: str) -> dict:
        if version not in self.versions():
            raise FileNotFoundError(f"model {self.name} has no version {version}")
        return json.loads(
            self._folder.read_text(f"{version}/{self._cards(version)[-1]}")
        )

    def versions(self) -> list[str]:
        return [name for name in self._folder.names() if self._cards(name)]

    def next_version(self) -> str:
        numbers = [
            int(name[1:])
            for name in self.versions()
            if name.startswith("v") and name[1:].isdigit()
        ]
        return f"v{max(numbers, default=0) + 1}"

    def unused_version(self, version: str | None = None) -> str:
        """Return ``version``, raising if it is invalid or already exists. Defaults to the next of v1, v2, ..."""
        if version is None:
            return self.next_version()
        if not re.fullmatch(r"[^\W_][\w.-]*", version):
            raise ValueError(
                f"{version!r} cannot name a version; use letters, digits, dots, dashes and underscores"
            )
        if self._cards(version):
            raise FileExistsError(f"model {self.name} already has a version {version}")
        return version

    def save(
        self, version: str, forecaster: Forecaster, overwrite: bool = False
    ) -> None:
        existing_cards = self._cards(version) if overwrite else []
        model_path = f"{version if existing_cards else self.unused_version(version)}/trees-{uuid.uuid4().hex}"
        forecaster.model.save(f"{self._folder.path}/{model_path}")
        card = {
            "trees": model_path,
            "inputs": list(forecaster.inputs),
            "categories": list(forecaster.categories),
            "settings": asdict(forecaster.settings),
            "metrics": forecaster.metrics,
            "trained_through": forecaster.trained_through
            and forecaster.trained_through.isoformat(),
        }
        self._folder.publish_text(
            f"{version}/card-{len(existing_cards) + 1:06d}.json", json.dumps(card)
        )

    def default_version(self) -> str:
        pointer_files = self._folder.names(_DEFAULTS)
        return (
            self._folder.read_text(f"{_DEFAULTS}/{pointer_files[-1]}")
            if pointer_files
            else FIRST_VERSION
        )

    def make_default(self, version: str) -> None:
        """Atomically set a saved version as the default."""
        self.card(version)
        self._folder.publish_text(
            f"{_DEFAULTS}/{len(self._folder.names(_DEFAULTS)) + 1:06d}.txt", version
        )

    def load(self, version: str | None = None) -> Forecaster:
        card = self.card(version or self.default_version())
        model = GBTRegressionModel.load(f"{self._folder.path}/{card['trees']}")
        settings = BoostingParams(**card["settings"])
        return Forecaster(
            model,
            card["inputs"],
            card["categories"],
            settings,
            card["metrics"],
            _last_training_date(card),
        )

    def listing(self) -> list[dict]:
        """Return one record per version with its last training date, default flag, hyperparameters and metrics."""
        cards = {version: self.card(version) for version in self.versions()}
        default = self.default_version()
        return [
            {
                "model_version": version,
                "trained_through": _last_training_date(card),
                "is_default": version == default,
            }
            | card["settings"]
            | card["metrics"]
            for version, card in cards.items()
        ]

    def load_or_train(
        self, version: str | None, train_fn: Callable[[], Forecaster]
    ) -> Forecaster:
        version = version or self.default_version()
        if not self._cards(version):
            self.save(version, train_fn())
        return self.load(version)
