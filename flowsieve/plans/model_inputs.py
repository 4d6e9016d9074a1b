"""Model input queries: the chronological train/test split and categorical encoding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.jobs.experiments import split_by_time
from flowsieve.models.classifiers import prepare_model_input
from flowsieve.models.drift import input_drift
from flowsieve.models.encoding import BASELINE, FEATURE_SETS, MULTIMODAL, Encoding
from flowsieve.operators import timeline
from flowsieve.operators.features import split_and_enrich
from flowsieve.plans import inputs
from flowsieve.sources.scratch import scratch_folder


def _load_split_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = inputs.payments(spark, data_dir)
    return prepare_model_input(
        timeline.time_split(payments, timeline.split_point(payments))
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to the training or test set using an exact 80/20 chronological split."""
    split = split_by_time(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )
    return split.select("txn_id", "event_epoch", "is_train")


def approx_split_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20th, 40th, 60th and 80th percentiles of payment event time in a single pass."""
    return timeline.approximate_split_points(
        inputs.payments(spark, data_dir), [20, 40, 60, 80]
    )


def distinct_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiments' deduplicated test set, excluding payments that also appear in the training set."""
    payments = inputs.payments(spark, data_dir)
    return timeline.distinct_holdout(payments, timeline.split_point(payments))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category value's index, fitted on the training set, with its train and test row counts."""
    model_input = _load_split_model_input(spark, data_dir)
    train = model_input.filter("is_train")
    return Encoding.fit(train).usage(train, model_input.filter("NOT is_train"))


def baseline_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid payment's baseline vector as one row for the amount and one per active one-hot slot."""
    model_input = _load_split_model_input(spark, data_dir)
    encoding = Encoding.fit(model_input.filter("is_train"))
    vector_size = lit(encoding.vector_size(BASELINE)).alias("vector_size")
    return encoding.slot_values(model_input, BASELINE).select(
        "txn_id", "slot", "slot_value", vector_size, "is_train"
    )


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for each vector slot in the three feature sets."""
    encoding = Encoding.fit(_load_split_model_input(spark, data_dir).filter("is_train"))
    slot_name_dfs = (
        encoding.slot_names(features).select(lit(name).alias("feature_set"), "*")
        for name, features in FEATURE_SETS.items()
    )
    return reduce(DataFrame.union, slot_name_dfs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's train-to-test drift, with graph features computed as of the training cutoff."""
    payments = inputs.payments(spark, data_dir)
    return input_drift(
        prepare_model_input(split_and_enrich(payments, timeline.split_point(payments))),
        MULTIMODAL,
    )
