"""Jobs that train and save a model, and score payments with the saved model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.functions.common import is_finite
from flowsieve.jobs.ingest import INGEST_TABLES, ingest_csv
from flowsieve.models.classifiers import Classifier, TrainingSet, filter_valid_payments
from flowsieve.models.encoding import MULTIMODAL, Encoding
from flowsieve.operators.changes import filter_batch_accounts, deduplicate_feed
from flowsieve.operators.components import connected_components
from flowsieve.operators.features import (
    account_features,
    enrich_transactions,
    find_hot_accounts,
    split_and_enrich,
)
from flowsieve.operators.skew import lookup
from flowsieve.operators.timeline import split_point
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import StoredTable, VersionLog, publish
from flowsieve.sources.tables import read_transactions


@dataclass(frozen=True)
class Detector:
    """A saved classifier with the account features that it was trained on."""

    classifier: Classifier
    accounts: StoredTable

    @classmethod
    def train(
        cls, payments: DataFrame, path: str, model: str = "random_forest"
    ) -> Detector:
        valid_df = filter_valid_payments(payments)
        accounts, hot_accounts, encoding = run_concurrently(
            payments.sparkSession,
            lambda: account_features(payments),
            lambda: find_hot_accounts(payments),
            lambda: Encoding.fit(valid_df),
        )
        # Index the categorical columns first so that they are shuffled and stored as compact numeric indices.
        enriched = enrich_transactions(
            encoding.index(valid_df, MULTIMODAL.categories), accounts, hot=hot_accounts
        )
        train_set = TrainingSet.store_indexed(enriched, MULTIMODAL, encoding)
        return cls._save(train_set.fit(model), accounts, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        folder = VersionLog(spark, path).latest()
        return cls(Classifier.load(spark, folder), _stored_accounts(spark, folder))

    @classmethod
    def _save(cls, classifier: Classifier, accounts: DataFrame, path: str) -> Detector:
        spark = accounts.sparkSession
        with VersionLog(spark, path).publish() as folder:
            table = _stored_accounts(spark, folder)
            # Cluster the table by key now so that scoring jobs never have to write to the detector.
            run_concurrently(
                spark,
                lambda: classifier.save(folder),
                lambda: table.replace_laid_out(accounts),
            )
        return cls(classifier, table)

    def copy_to(self, path: str) -> None:
        """Publish this detector as the latest version at ``path``. If interrupted, the previous one stays current."""
        self._save(self.classifier, self.accounts.read(), path)

    def score(self, payments: DataFrame) -> DataFrame:
        """Return the payments that have a finite amount, with their graph features, score and prediction."""
        scorable = payments.filter(is_finite(col("amount")))
        return self.classifier.score(
            enrich_transactions(
                scorable, filter_batch_accounts(self.accounts, scorable)
            )
        )


def _stored_accounts(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/accounts", key=["account"])


def get_unscorable_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that a detector skips because they have no finite amount."""
    return payments.filter(~is_finite(col("amount")))


def train_detector(
    spark: SparkSession, source: str, output: str, model: str = "random_forest"
) -> Detector:
    """Train a multimodal classifier on the full history and save it with its encoding and features."""
    return Detector.train(read_transactions(spark, source), output, model)


def score_transactions(
    spark: SparkSession, source: str, detector: str, output: str
) -> DataFrame:
    """Deduplicate a batch of payments and score it with a saved detector.

    Publishes and returns ``scores``. Payments without a finite amount are published as ``unscored``.
    """
    loaded_detector, payments = run_concurrently(
        spark,
        lambda: Detector.load(spark, detector),
        lambda: checkpoint(deduplicate_feed(read_transactions(spark, source))),
    )
    publish(get_unscorable_payments(payments), output, "unscored")
    return publish(loaded_detector.score(payments), output, "scores")


def alerts_from_exports(
    spark: SparkSession, source: str, output: str, source_format: str = "csv"
) -> DataFrame:
    """Run the end-to-end pipeline on CSV exports and generate alerts for the most recent fifth of the payments.

    Publishes the ingest tables, then ``components``, ``enriched``, ``model``, ``scores`` and ``alerts``.
    Returns ``scores``. A restart reuses every completed stage, so each input needs its own output
    location.
    """

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").read_or_build(build)

    if not all(
        StoredTable(spark, f"{output}/{name}").exists() for name in INGEST_TABLES
    ):
        ingest_csv(spark, source, output, source_format)
    payments = read_transactions(spark, f"{output}/payments")
    components, enriched = run_concurrently(
        spark,
        lambda: run_stage("components", lambda: connected_components(payments)),
        lambda: run_stage(
            "enriched", lambda: split_and_enrich(payments, split_point(payments))
        ),
    )
    model_log = VersionLog(spark, f"{output}/model")
    if not model_log.exists():
        with model_log.publish() as folder:
            TrainingSet.encode(enriched.filter("is_train"), MULTIMODAL).fit(
                "random_forest"
            ).save(folder)
    scores = run_stage(
        "scores", lambda: _score_test_period(enriched, components, model_log.latest())
    )
    run_stage("alerts", lambda: scores.filter("is_alert"))
    return scores


def _score_test_period(
    enriched: DataFrame, components: DataFrame, model_folder: str
) -> DataFrame:
    test = lookup(
        enriched.filter("NOT is_train"),
        components.withColumnRenamed("account", "sender"),
        "sender",
        "txn_id",
    )
    scored = Classifier.load(enriched.sparkSession, model_folder).score(test)
    return scored.selectExpr(
        "txn_id", "component_id", "label", "score", "prediction = 1 AS is_alert"
    )
