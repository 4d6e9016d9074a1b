"""Training, scoring and persistence for the four classifiers."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flowsieve.arguments import InputError, require_one_of
from flowsieve.functions.common import quoted_columns, is_binary, is_finite
from flowsieve.models.counted_trees import TREE_PARAMETERS, CountedRows, TreeEstimator
from flowsieve.models.encoding import (
    MAX_INLINE_VALUES,
    MULTIMODAL,
    Encoding,
    FeatureSet,
    nominal_metadata,
)
from flowsieve.models.linear_scores import linear_scores
from flowsieve.models.tree_scores import tree_scores
from flowsieve.session import lazy_once, run_concurrently
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import checkpoint, checkpoint_preserving_layout

SEED = 20_240_101

# minInfoGain prevents splits caused by floating-point noise.
_TREE_SETTINGS = {
    "impurity": "gini",
    "maxDepth": 5,
    "maxBins": 32,
    "minInfoGain": 1e-14,
    "seed": SEED,
}
_LINEAR_SETTINGS = {"maxIter": 100, "regParam": 0.0}

ESTIMATORS = {
    "logistic_regression": partial(LogisticRegression, **_LINEAR_SETTINGS),
    "decision_tree": partial(DecisionTreeClassifier, **_TREE_SETTINGS),
    "random_forest": partial(RandomForestClassifier, numTrees=100, **_TREE_SETTINGS),
    "linear_svm": partial(LinearSVC, **_LINEAR_SETTINGS),
}

# The partition count depends only on the training row count, so session config cannot affect the model.
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8

# Above this row count, trees are trained on binned row counts instead of caching every row.
MAX_CACHED_TREE_ROWS = 300_000

_DESCRIPTION_SCHEMA = "model string, name string, numeric array<string>, categories array<string>, top_features int"


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a finite amount and a label of 0 or 1."""
    return payments.filter(is_finite(col("amount")) & is_binary(col("label")))


def prepare_model_input(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Checkpoint the valid payments, keeping only the model columns and ``extra_cols``."""
    model_cols = ("txn_id", "is_train", "label", *MULTIMODAL.columns)
    return checkpoint(
        filter_valid_payments(payments).select(
            *(name for name in model_cols if name in payments.columns), *extra_cols
        )
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the encoding it was trained with.

    ``by_columns`` is an optional column expression that scores numeric columns and category indexes directly,
    without assembling a feature vector. For tree models it is built from ``nodes``.
    """

    name: str
    features: FeatureSet
    encoding: Encoding
    model: ClassificationModel
    by_columns: Column | None = field(default=None, compare=False)
    nodes: list[tuple] | None = field(default=None, compare=False, repr=False)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``score``, ``prediction``, ``raw_score`` and ``has_unseen_category`` to payments."""
        if self.by_columns is None:
            return self.score_encoded(self.encoding.assemble(payments, self.features))
        scored = self.score_encoded(
            self.encoding.index(payments, self.features.categories)
        )
        return scored.drop(
            *(name for name in self.features.indexes if name not in payments.columns)
        )

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Score encoded payments with the laundering probability, or the signed margin for the SVM."""
        has_probability = self.model.hasParam("probabilityCol")
        if self.by_columns is None:
            raw_score = vector_to_array(col("rawPrediction"))[1]
            score = (
                vector_to_array(col("probability"))[1] if has_probability else raw_score
            )
            scored = self.model.transform(encoded)
        else:
            score = col("_scores.score")
            raw_score = col("_scores.raw_score")
            scored = encoded.withColumn("_scores", self.by_columns)
        return scored.select(
            *quoted_columns(encoded.drop("features", "score")),
            score.alias("score"),
            raw_score.alias("raw_score"),
        ).withColumn(
            "prediction", (col("score") > (0.5 if has_probability else 0.0)).cast("int")
        )

    def save(self, folder: str) -> None:
        """Save the model and its encoding to ``folder``, which must not already contain a model."""
        spark = self.encoding.vocabulary.sparkSession
        features = self.features
        description = [
            (
                self.name,
                features.name,
                features.numeric,
                features.categories,
                features.top_features,
            )
        ]
        run_concurrently(
            spark,
            lambda: PipelineModel([self.model]).save(f"{folder}/model"),
            lambda: self.encoding.vocabulary.write.parquet(f"{folder}/vocabulary"),
            lambda: create_small_dataframe(
                spark, description, _DESCRIPTION_SCHEMA
            ).write.json(f"{folder}/description"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        description, encoding, pipeline = run_concurrently(
            spark,
            lambda: spark.read.json(
                f"{folder}/description", _DESCRIPTION_SCHEMA
            ).first(),
            lambda: Encoding(spark.read.parquet(f"{folder}/vocabulary")),
            lambda: PipelineModel.load(f"{folder}/model"),
        )
        features = FeatureSet(
            description.name,
            tuple(description.numeric),
            tuple(description.categories),
            description.top_features,
        )
        model = pipeline.stages[0]
        score_expr = None
        nodes = None
        if isinstance(model, RandomForestClassificationModel):
            nodes_df = spark.read.parquet(f"{folder}/model/stages/0_{model.uid}/data")
            nodes = nodes_df.select("treeID", "nodeData").collect()
            score_expr = tree_scores(
                nodes, True, features.numeric, encoding.widths_of(features)
            )
        return cls(description.model, features, encoding, model, score_expr, nodes)


@dataclass(frozen=True)
class TrainingSet:
    """Training data shared across fits. Each representation is materialized once, on first use."""

    features: FeatureSet
    encoding: Encoding
    size: int
    _vectors: Callable[[], DataFrame]
    _counted: Callable[[], CountedRows] | None

    @classmethod
    def encode(
        cls, train_df: DataFrame, features: FeatureSet, encoding: Encoding | None = None
    ) -> TrainingSet:
        """Encode already validated rows, fitting an encoding on them if none is given."""
        size, encoding = run_concurrently(
            train_df.sparkSession,
            train_df.count,
            lambda: encoding or Encoding.fit(train_df),
        )
        return cls._of(
            encoding.index(train_df, features.categories), size, features, encoding
        )

    @classmethod
    def store_indexed(
        cls, indexed: DataFrame, features: FeatureSet, encoding: Encoding
    ) -> TrainingSet:
        """Build a training set from valid, already indexed rows, checkpointing only the model columns."""
        checkpointed = checkpoint(
            indexed.select("txn_id", "label", *features.numeric, *features.indexes)
        )
        return cls._of(checkpointed, checkpointed.count(), features, encoding)

    @classmethod
    def _of(
        cls, indexed: DataFrame, size: int, features: FeatureSet, encoding: Encoding
    ) -> TrainingSet:
        if not size:
            raise InputError(
                "no training row has both a finite amount and a label of 0 or 1"
            )
        widths = encoding.widths_of(features)
        get_vectors = lazy_once(
            partial(_materialize_vectors, indexed, size, features, encoding)
        )
        get_binned = lazy_once(
            partial(
                CountedRows.of,
                indexed,
                size,
                features.numeric,
                widths,
                _TREE_SETTINGS["maxBins"],
            )
        )
        return cls(
            features,
            encoding,
            size,
            get_vectors,
            get_binned if size > MAX_CACHED_TREE_ROWS else None,
        )

    @property
    def vectors(self) -> DataFrame:
        return self._vectors()

    @property
    def _scores_by_columns(self) -> bool:
        """Whether the dataset is large and a linear model has few enough coefficients to inline in the query plan."""
        return (
            bool(self._counted)
            and self.encoding.vector_size(self.features) <= MAX_INLINE_VALUES
        )

    def prepared(self) -> TrainingSet:
        """Eagerly materialize every representation so that per-model timings exclude shared work."""
        run_concurrently(
            self.encoding.vocabulary.sparkSession,
            *filter(None, (self._vectors, self._counted)),
        )
        return self

    def encode_alike(self, test_df: DataFrame) -> DataFrame:
        """Return IDs, labels and the ``score_encoded`` inputs for any model fitted with its default settings."""
        indexed = self.encoding.index(test_df, self.features.categories)
        input_cols = ("txn_id", "label", *self.features.numeric, *self.features.indexes)
        if self._scores_by_columns:
            return indexed.select(*input_cols)
        return self.encoding.to_vectors(indexed, self.features).select(
            *input_cols, "features"
        )

    def balanced(self) -> TrainingSet:
        """Return a copy weighted so that each class has half of the total weight."""
        positive_count = self.vectors.filter(col("label") == 1).count()
        class_size = when(col("label") == 1, positive_count).otherwise(
            self.size - positive_count
        )
        weighted = self.vectors.withColumn("weight", self.size / 2 / class_size)
        return replace(self, _vectors=lambda: weighted, _counted=None)

    def fit(self, model: str, **overrides: Any) -> Classifier:
        """Fit one of ``ESTIMATORS``; ``overrides`` are Spark ML parameters."""
        require_one_of(ESTIMATORS, model=model)
        estimator = ESTIMATORS[model](**overrides)
        feature_layout = (self.features.numeric, self.encoding.widths_of(self.features))
        if (
            self._counted
            and isinstance(estimator, TreeEstimator)
            and overrides.keys() <= TREE_PARAMETERS
        ):
            fitted, nodes = self._counted().fit(estimator)
            score_expr = tree_scores(
                nodes, isinstance(estimator, RandomForestClassifier), *feature_layout
            )
            return Classifier(
                model, self.features, self.encoding, fitted, score_expr, nodes
            )
        is_linear = estimator.hasParam("maxIter")
        vectors = self.vectors
        if "weight" in vectors.columns:
            estimator.setWeightCol("weight")
        if is_linear:
            # Coalesce because linear models make hundreds of cheap passes, where small-task overhead dominates.
            vectors = vectors.coalesce(math.ceil(self.size / _ROWS_PER_PARTITION))
        fitted = estimator.fit(vectors)
        score_expr = (
            linear_scores(fitted, *feature_layout)
            if is_linear and self._scores_by_columns
            else None
        )
        return Classifier(model, self.features, self.encoding, fitted, score_expr)


def _materialize_vectors(
    indexed: DataFrame, size: int, features: FeatureSet, encoding: Encoding
) -> DataFrame:
    """Checkpoint labels and feature vectors, partitioned and sorted by ``txn_id``.

    Spark ML's random forest samples by partition and row position. A deterministic layout keeps input
    partitioning and task retries from affecting the model.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(size / _ROWS_PER_PARTITION))
    partitioned = indexed.repartition(num_partitions, "txn_id").sortWithinPartitions(
        "txn_id"
    )
    vectors = (
        encoding.to_vectors(partitioned, features)
        .select("label", "features")
        .withMetadata("label", nominal_metadata(2))
    )
    return checkpoint_preserving_layout(vectors)
