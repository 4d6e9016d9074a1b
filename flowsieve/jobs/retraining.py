"""Retraining job that fits a model on the updated history and promotes it only if it outperforms the incumbent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from flowsieve.jobs import updates
from flowsieve.jobs.scoring import Detector
from flowsieve.models.classifiers import filter_valid_payments
from flowsieve.operators.metrics import auc
from flowsieve.operators.timeline import filter_payments_between, split_point
from flowsieve.session import map_concurrently
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import publish
from flowsieve.sources.tables import read_transactions

_REPORT_COLUMNS = (
    "model_role string, train_rows long, train_flagged long, test_rows long, test_flagged long, auc double,"
    " is_serving boolean"
)


def retrain_and_promote(
    spark: SparkSession, source: str, deliveries: str, reviews: str, output: str
) -> DataFrame:
    """Update the history, train a challenger on it, and promote the challenger if it beats the incumbent's AUC.

    Each model is trained on the first 80% of its own history. Both are evaluated on the rest of the updated history,
    excluding payments in the incumbent's training set. Publishes the history as ``payments``, both ``models``, their
    ``scores``, the winning detector as ``serving``, and ``promotion``. Returns ``promotion``.
    """
    updates.store_history(spark, source, output)
    updates.merge_feed(spark, deliveries, output)
    histories = [
        read_transactions(spark, source),
        checkpoint(updates.apply_reviews(spark, reviews, output)),
    ]
    cutoffs = map_concurrently(spark, split_point, histories)
    train_sets = {
        role: filter_payments_between(history, None, cutoff)
        for role, history, cutoff in zip(
            ("incumbent", "challenger"), histories, cutoffs
        )
    }
    holdout = filter_valid_payments(
        filter_payments_between(histories[1], cutoffs[1], None)
    )
    test_set = checkpoint(
        holdout.join(train_sets["incumbent"].select("txn_id"), "txn_id", "left_anti")
    )

    def train_and_evaluate(role: str) -> tuple[Detector, tuple, float | None]:
        detector = Detector.train(train_sets[role], f"{output}/models/{role}")
        scored = detector.score(test_set).select(
            "txn_id", "label", "score", "prediction"
        )
        scores = publish(scored, output, f"scores/{role}")
        return (
            detector,
            (
                *_count_total_and_flagged(filter_valid_payments(train_sets[role])),
                *_count_total_and_flagged(scores),
            ),
            auc(scores, []).first().auc,
        )

    detectors, counts, auc_scores = zip(
        *map_concurrently(spark, train_and_evaluate, train_sets)
    )
    best_index = int(None not in auc_scores and auc_scores[1] > auc_scores[0])
    detectors[best_index].copy_to(f"{output}/serving")
    rows = [
        (role, *counts[index], auc_scores[index], index == best_index)
        for index, role in enumerate(train_sets)
    ]
    return publish(
        create_small_dataframe(spark, rows, _REPORT_COLUMNS), output, "promotion"
    )


def _count_total_and_flagged(payments: DataFrame) -> tuple[int, int]:
    return payments.agg(count("*"), expr("count_if(label = 1)")).first()
