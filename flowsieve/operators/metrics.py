"""Binary classification metrics for laundering scores and predictions.

Each function takes a DataFrame with ``label``, ``score`` and ``prediction`` and evaluates every group in ``by``,
such as every model or monitor, in the same pass. Rows without valid inputs for a metric are excluded from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from flowsieve.functions.arrays import count_below
from flowsieve.functions.common import is_binary, is_finite, safe_divide, total
from flowsieve.operators.ordering import with_running_totals
from flowsieve.operators.skew import lookup
from flowsieve.sources.scratch import checkpoint

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(is_finite(col("score")) & is_binary(col("label")))


def _filter_valid_predictions(scored: DataFrame) -> DataFrame:
    return scored.filter(is_binary(col("prediction")) & is_binary(col("label")))


def _class_count_exprs() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _confusion_matrix_exprs() -> list[Column]:
    return [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def _roc_auc_expr() -> Column:
    """Return the ROC AUC from per-score class counts and ``negatives_so_far``, or null if either class is absent.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half. Pair counts
    use doubles because they can overflow 64-bit integers.
    """
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def _aggregate_with_auc(
    scored: DataFrame, by: Sequence[str], count_exprs: list[Column]
) -> DataFrame:
    per_score = (
        _filter_valid_scores(scored)
        .groupBy(*by, "score")
        .agg(*_class_count_exprs(), *count_exprs)
    )
    ranked = with_running_totals(
        per_score, {"negatives_so_far": col("negatives")}, ["score"], by
    )
    return ranked.groupBy(*by).agg(
        *map(total, per_score.drop(*by, "score").columns), _roc_auc_expr().alias("auc")
    )


def auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact area under the ROC curve."""
    return _aggregate_with_auc(scored, by, [])


def binned_auc(scored: DataFrame, by: Sequence[str], bins: int = 1000) -> DataFrame:
    """Approximate ``auc`` using about ``bins`` score bins per group, which avoids sorting the scores.

    Bin boundaries are quantiles, and a score equal to a boundary gets its own bin. A large group of tied scores
    is therefore never merged with neighbouring scores, and the worst-case error is about ``2 / bins``.
    """
    scored = _filter_valid_scores(scored)
    num_quantiles = bins // 2
    probabilities = expr(
        f"array({', '.join(f'{step / num_quantiles}D' for step in range(1, num_quantiles))})"
    )
    distinct_quantiles = array_distinct(
        percentile_approx("score", probabilities, accuracy=20 * bins)
    )
    boundaries = scored.groupBy(*by).agg(distinct_quantiles.alias("borders"))
    cumulative_window = Window.partitionBy(*by).orderBy("borders_below", "is_border")
    return (
        lookup(scored, checkpoint(boundaries), by, "txn_id")
        .withColumn(
            "borders_below", count_below(col("borders"), col("score"), num_quantiles)
        )
        .groupBy(
            *by,
            "borders_below",
            expr("get(borders, borders_below) <=> score AS is_border"),
        )
        .agg(*_class_count_exprs())
        .withColumn("negatives_so_far", F.sum("negatives").over(cumulative_window))
        .groupBy(*by)
        .agg(
            total("positives"),
            total("negatives"),
            _roc_auc_expr().alias("auc_estimate"),
        )
    )


def _count_alerts_per_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each distinct score, compute class counts, ``tp``/``fp`` at or above it, and ``flagged``/``clean`` totals."""
    # Adding zero normalizes -0.0 to 0.0.
    threshold = (col("score") + 0.0).alias("threshold")
    per_score = checkpoint(
        _filter_valid_scores(scored).groupBy(*by, threshold).agg(*_class_count_exprs())
    )
    totals = per_score.groupBy(*by).agg(
        F.sum("positives").alias("flagged"), F.sum("negatives").alias("clean")
    )
    with_totals = lookup(per_score, checkpoint(totals), by, "threshold")
    alert_counts = {"tp": col("positives"), "fp": col("negatives")}
    return with_running_totals(with_totals, alert_counts, [desc("threshold")], by)


def compute_threshold_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute TP and FP counts, their rates and precision, using each distinct score as the alert threshold."""
    return _count_alerts_per_threshold(scored, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        safe_divide(col("tp"), col("tp") + col("fp")).alias("alert_precision"),
        safe_divide(col("tp"), col("flagged")).alias("tp_rate"),
        safe_divide(col("fp"), col("clean")).alias("fp_rate"),
    )


def compute_precision_summary(
    scored: DataFrame, by: Sequence[str], budget_percent: int = 1
) -> DataFrame:
    """Compute average precision, and the true positives when alerts are capped at ``budget_percent`` of the rows.

    Because laundering is rare, these metrics distinguish between models that have the same ROC AUC.
    """
    curve = _count_alerts_per_threshold(scored, by).withColumn(
        "alerts", col("tp") + col("fp")
    )
    budget_filter = (
        f"FILTER (WHERE 100 * alerts <= {budget_percent} * (flagged + clean))"
    )
    return curve.groupBy(*by).agg(
        expr(
            "try_divide(sum(positives * (tp / alerts)), max(flagged)) AS average_precision"
        ),
        expr(f"min(threshold) {budget_filter} AS budget_threshold"),
        expr(f"coalesce(max(alerts) {budget_filter}, 0) AS budget_alerts"),
        expr(f"coalesce(max(tp) {budget_filter}, 0) AS budget_caught"),
    )


def _class_metrics_expr(label: int) -> Column:
    """Return one class's counts, precision, recall and F1 from the confusion matrix. Division by zero yields 0."""
    true_positives, false_negatives, false_positives = map(
        col, ("tp", "fn", "fp") if label == 1 else ("tn", "fp", "fn")
    )
    actual = true_positives + false_negatives
    predicted = true_positives + false_positives
    return struct(
        lit(label).alias("class_label"),
        actual.alias("actual_rows"),
        predicted.alias("predicted_rows"),
        true_positives.alias("correct_rows"),
        safe_divide(true_positives, predicted).alias("class_precision"),
        safe_divide(true_positives, actual).alias("class_recall"),
        safe_divide(2 * true_positives, actual + predicted).alias("class_f1"),
    )


def compute_class_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1, with one row each for the clean and laundering classes."""
    confusion = (
        _filter_valid_predictions(scored).groupBy(*by).agg(*_confusion_matrix_exprs())
    )
    return confusion.select(
        *by, inline(array(_class_metrics_expr(0), _class_metrics_expr(1)))
    )


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, exact AUC, per-class precision and recall, and F1 weighted by class size."""
    return (
        _aggregate_with_auc(
            _filter_valid_predictions(scored), by, _confusion_matrix_exprs()
        )
        .withColumns(
            {"clean": _class_metrics_expr(0), "flagged": _class_metrics_expr(1)}
        )
        .selectExpr(
            *by,
            "positives + negatives AS row_count",
            "positives",
            *CONFUSION_CELLS,
            "auc",
            "clean.class_precision AS precision_0",
            "clean.class_recall AS recall_0",
            "flagged.class_precision AS precision_1",
            "flagged.class_recall AS recall_1",
            "(negatives * clean.class_f1 + positives * flagged.class_f1) / (positives + negatives) AS weighted_f1",
        )
    )
