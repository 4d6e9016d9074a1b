"""Queries for payment ingestion, validation and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.times import event_epoch, event_timestamp
from flowsieve.jobs import updates
from flowsieve.jobs.ingest import ingest_csv
from flowsieve.operators.quality import count_rule_violations
from flowsieve.plans import inputs
from flowsieve.schema import PAYMENT_COLUMNS
from flowsieve.sources.scratch import scratch_folder


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the accepted payments as typed records."""
    return ingest_csv(
        spark, inputs.path(data_dir, "export_lines"), scratch_folder(spark), "lines"
    ).payments


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return the quarantined lines with their source location and rejection reason."""
    return ingest_csv(
        spark, inputs.path(data_dir, "export_lines"), scratch_folder(spark), "lines"
    ).quarantine


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored payments that violate each data quality rule."""
    return count_rule_violations(inputs.payments(spark, data_dir))


def payment_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment's event time both strictly (for triage) and leniently (for the models)."""
    payments = inputs.payments(spark, data_dir)
    return payments.select(
        "txn_id",
        event_timestamp().alias("event_time"),
        event_epoch().alias("event_epoch"),
    )


def upsert_feed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored history and return each payment with its merge action."""
    store_dir = scratch_folder(spark)
    updates.store_history(spark, inputs.path(data_dir, "payments"), store_dir)
    merged = updates.merge_feed(spark, inputs.path(data_dir, "payment_feed"), store_dir)
    return merged.select(*PAYMENT_COLUMNS, "merge_action")


def apply_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest label reviews and return each stored payment's old and new label."""
    store_dir = scratch_folder(spark)
    updates.store_history(spark, inputs.path(data_dir, "payments"), store_dir)
    relabelled = updates.apply_reviews(
        spark, inputs.path(data_dir, "label_reviews"), store_dir
    )
    return relabelled.selectExpr(
        "txn_id",
        "old_label",
        "label",
        "review_id",
        "NOT label <=> old_label AS is_changed",
    )
