"""Queries for classifier scoring, model explainability and model comparison experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs import experiments, insight, retraining, scoring
from flowsieve.models import explain
from flowsieve.models.classifiers import TrainingSet, prepare_model_input
from flowsieve.models.encoding import BASELINE, MULTIMODAL
from flowsieve.operators import features, timeline
from flowsieve.plans import inputs
from flowsieve.session import map_concurrently, run_concurrently, ensure_parallelism
from flowsieve.sources.scratch import scratch_folder

_ROW_COUNT_COLUMNS = ("train_rows", "test_rows", "test_flagged")
_METRIC_COLUMNS = (
    "tp",
    "fp",
    "fn",
    "tn",
    "auc",
    "precision_0",
    "recall_0",
    "precision_1",
    "recall_1",
    "weighted_f1",
)


def _prepare_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    """Return the encoded training set and the valid model input for both the training and test periods."""
    payments = inputs.payments(spark, data_dir)
    model_input = prepare_model_input(
        timeline.time_split(payments, timeline.split_point(payments))
    )
    return TrainingSet.encode(model_input.filter("is_train"), BASELINE), model_input


def _scores(
    spark: SparkSession, data_dir: str, model: str, balanced: bool = False
) -> DataFrame:
    training_set, model_input = _prepare_baseline(spark, data_dir)
    classifier = (training_set.balanced() if balanced else training_set).fit(model)
    return classifier.score(ensure_parallelism(model_input, "txn_id")).select(
        "txn_id", "is_train", "label", "score", "prediction"
    )


def _rank_features(
    spark: SparkSession, data_dir: str, models: tuple[str, str]
) -> DataFrame:
    payments = inputs.payments(spark, data_dir)
    accounts, split = run_concurrently(
        spark,
        lambda: features.account_features(payments),
        lambda: timeline.split_point(payments),
    )
    train_payments = timeline.filter_payments_between(payments, None, split)
    enriched = features.enrich_transactions(
        train_payments, accounts, hot=features.find_hot_accounts(payments)
    )
    training_set = TrainingSet.encode(prepare_model_input(enriched), MULTIMODAL)
    first, second = map_concurrently(
        spark, lambda model: explain.ranked_features(training_set.fit(model)), models
    )
    return first.unionByName(second)


def _evaluate_feature_set(
    spark: SparkSession, data_dir: str, feature_set: str, leak_free: bool = False
) -> DataFrame:
    input_path = inputs.path(data_dir, "payments")
    metrics = experiments.run_experiment(
        spark, input_path, scratch_folder(spark), feature_set, leak_free
    )
    return metrics.select("model", *_ROW_COUNT_COLUMNS, *_METRIC_COLUMNS)


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid payment's laundering probability with logistic regression on baseline features."""
    return _scores(spark, data_dir, "logistic_regression")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid payment's laundering probability with a decision tree on baseline features."""
    return _scores(spark, data_dir, "decision_tree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid payment's laundering probability with a random forest on baseline features."""
    return _scores(spark, data_dir, "random_forest")


def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid payment's margin with a linear SVM on baseline features."""
    return _scores(spark, data_dir, "linear_svm")


def class_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments with logistic regression, using balanced class weights to improve recall."""
    return _scores(spark, data_dir, "logistic_regression", balanced=True)


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree as auditable rules, with the payments that reach each node."""
    training_set, model_input = _prepare_baseline(spark, data_dir)
    return explain.tree_rules(training_set.fit("decision_tree"), model_input)


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment and graph features by importance in the decision tree and the random forest."""
    ranked = _rank_features(spark, data_dir, ("decision_tree", "random_forest"))
    return ranked.withColumnRenamed("weight", "importance").drop("intercept")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment and graph features by coefficient magnitude in the two linear models."""
    ranked = _rank_features(spark, data_dir, ("logistic_regression", "linear_svm"))
    return ranked.withColumnRenamed("weight", "coefficient")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leak-free multimodal random forest's drop in test AUC when each input column is permuted."""
    payments = inputs.payments(spark, data_dir)
    model_input = prepare_model_input(
        features.split_and_enrich(payments, timeline.split_point(payments))
    )
    forest = TrainingSet.encode(model_input.filter("is_train"), MULTIMODAL).fit(
        "random_forest"
    )
    return explain.shuffled_column_losses(forest, model_input.filter("NOT is_train"))


def baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the four classifiers using payment fields only."""
    return _evaluate_feature_set(spark, data_dir, "baseline")


def graph_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the four classifiers using graph features only."""
    return _evaluate_feature_set(spark, data_dir, "graph")


def multimodal_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the four classifiers using both payment fields and graph features."""
    return _evaluate_feature_set(spark, data_dir, "multimodal")


def leak_free_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the multimodal experiment with graph features from the training period only."""
    return _evaluate_feature_set(spark, data_dir, "multimodal", leak_free=True)


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every classifier on every feature set and report its AUC gain over its baseline."""
    comparison = experiments.compare_feature_sets(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )
    return comparison.select(
        "feature_set", "model", *_ROW_COUNT_COLUMNS, "tp", "fp", "auc", "auc_gain"
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the multimodal random forest on four successive periods, training each fold on earlier data."""
    folds = experiments.walk_forward(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )
    return folds.select("fold", *_ROW_COUNT_COLUMNS, "tp", "fp", "auc")


def unseen_network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the multimodal random forest on three folds grouped by component to test generalization."""
    folds = experiments.validate_across_networks(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )
    return folds.select("fold", *_ROW_COUNT_COLUMNS, "tp", "fp", "auc")


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three random forest depths on a validation period and report the test result for the best."""
    return experiments.tune_depth(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )


def model_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and scoring time in seconds for each multimodal classifier, run in isolation."""
    return experiments.time_models(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )


def scheme_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-scheme detection on densely connected payments for random forests with and without graph features."""
    report = insight.report_detection(
        spark, inputs.path(data_dir, "woven_payments"), scratch_folder(spark), "scheme"
    )
    return report.withColumnRenamed("group_auc", "scheme_auc")


def explain_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test payment's log-odds into amount, network and categorical feature contributions."""
    return insight.explain_scores(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion forest with a challenger retrained with the feed and reviews; report which now serves."""
    input_paths = (
        inputs.path(data_dir, table)
        for table in ("payments", "payment_feed", "label_reviews")
    )
    return retraining.retrain_and_promote(spark, *input_paths, scratch_folder(spark))


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the full history, then reload it to score the payment feed."""
    model_dir = scratch_folder(spark)
    scoring.train_detector(spark, inputs.path(data_dir, "payments"), model_dir)
    scores = scoring.score_transactions(
        spark, inputs.path(data_dir, "payment_feed"), model_dir, scratch_folder(spark)
    )
    return scores.select(
        "txn_id", "label", "has_unseen_category", "score", "prediction"
    )


def export_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and alerts for the latest 20% of the CSV exports, using a random forest trained on the rest."""
    return scoring.alerts_from_exports(
        spark, inputs.path(data_dir, "export_lines"), scratch_folder(spark), "lines"
    )
