"""Queries that return each streaming job's stored output after it has processed the available feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs.scoring import train_detector
from flowsieve.operators.components import with_node_count
from flowsieve.plans import inputs
from flowsieve.sources.scratch import scratch_folder
from flowsieve.streaming import alerts, tables
from flowsieve.streaming.feed import Feed


def _open_feed(data_dir: str) -> Feed:
    return Feed(inputs.path(data_dir, "payment_feed"))


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed payments with their outcome: ``accepted`` or the rejection reason."""
    accepted, quarantine = tables.land_feed(
        spark, _open_feed(data_dir), scratch_folder(spark)
    )
    ingested_df = accepted.read().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    outcome_expr = "coalesce(reason, 'accepted') AS outcome"
    return ingested_df.selectExpr(
        "txn_id", outcome_expr, "sender", "receiver", "amount", "label", "event_time"
    )


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component ID and size for each account in the feed."""
    components_df = tables.track_components(
        spark, _open_feed(data_dir), scratch_folder(spark)
    ).read()
    return with_node_count(components_df).select(
        "account", "component_id", "node_count"
    )


def stream_account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of feed payments received (in-degree) and sent (out-degree) by each account."""
    degrees_df = tables.track_degrees(
        spark, _open_feed(data_dir), scratch_folder(spark)
    ).read()
    return degrees_df.select(
        "account", "in_degree", "out_degree", "is_source", "is_sink", "last_posted_at"
    )


def stream_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the historical edges and return the result."""
    return tables.track_edges(
        spark,
        _open_feed(data_dir),
        inputs.path(data_dir, "payments"),
        scratch_folder(spark),
    ).read()


def stream_daily_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's total, flagged and late-arriving payment counts by payment date."""
    return tables.track_days(spark, _open_feed(data_dir), scratch_folder(spark)).read()


def stream_component_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed payments whose sender or receiver belongs to a component with known laundering."""
    return alerts.alert_on_feed(
        spark,
        _open_feed(data_dir),
        inputs.path(data_dir, "payments"),
        scratch_folder(spark),
    ).read()


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich feed payments and score them with a random forest trained on historical payments."""
    detector_path = scratch_folder(spark)
    train_detector(spark, inputs.path(data_dir, "payments"), detector_path)
    scores_df = alerts.score_feed(
        spark, _open_feed(data_dir), detector_path, scratch_folder(spark)
    ).read()
    return scores_df.select(
        "txn_id",
        "sender_degree",
        "receiver_degree",
        "group_node_count",
        "score",
        "prediction",
    )
