"""Alerting and scoring for incoming payments, based on historical data that the feed never updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.jobs.scoring import Detector, get_unscorable_payments
from flowsieve.operators.changes import filter_batch_accounts, deduplicate_feed
from flowsieve.operators.components import connected_components, with_component_columns
from flowsieve.operators.skew import lookup_ends
from flowsieve.operators.triage import summarize_component_flags
from flowsieve.sources.store import StoredTable
from flowsieve.sources.tables import read_transactions
from flowsieve.streaming.feed import Feed


def alert_on_feed(
    spark: SparkSession, feed: Feed, history: str, output: str
) -> StoredTable:
    """Append to ``alerts`` each incoming payment whose sender or receiver is in a component with known laundering.

    The history's connected components are saved as ``known_accounts`` on the first run and reused afterwards.
    """
    payments = deduplicate_feed(feed.read(spark).select("txn_id", "sender", "receiver"))
    lookup = StoredTable(spark, f"{output}/known_accounts", key=["account"])
    lookup.read_or_build(
        lambda: _build_account_lookup(read_transactions(spark, history))
    )
    alerts = StoredTable(spark, f"{output}/alerts")
    feed.process(
        payments,
        output,
        "alerts",
        lambda df, batch_name: alerts.append(_build_alerts(df, lookup), batch_name),
    )
    return alerts


def _build_account_lookup(payments: DataFrame) -> DataFrame:
    components_df = connected_components(payments)
    flag_counts_df = summarize_component_flags(payments, components_df).select(
        "component_id", "flagged_count"
    )
    return with_component_columns(components_df, flag_counts_df)


def _build_alerts(payments: DataFrame, lookup: StoredTable) -> DataFrame:
    return (
        lookup_ends(
            payments,
            filter_batch_accounts(lookup, payments),
            ("sender", "receiver"),
            "txn_id",
            how="left",
        )
        .fillna(0, ["sender_flagged_count", "receiver_flagged_count"])
        .selectExpr(
            "txn_id",
            "sender_component_id AS sender_component",
            "receiver_component_id AS receiver_component",
            "sender_flagged_count + if(sender_component_id = receiver_component_id, 0, receiver_flagged_count)"
            " AS known_flagged",
        )
        .filter("known_flagged > 0")
    )


def score_feed(
    spark: SparkSession, feed: Feed, detector: str, output: str
) -> StoredTable:
    """Score incoming payments with a saved detector and append the results to ``scores``.

    Payments without a finite amount are written to ``unscored``.
    """
    model = Detector.load(spark, detector)
    scores = StoredTable(spark, f"{output}/scores")
    unscored = StoredTable(spark, f"{output}/unscored")

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        scores.append(model.score(batch_df), batch_name)
        unscored.append(get_unscorable_payments(batch_df), batch_name)

    feed.process(deduplicate_feed(feed.read(spark)), output, "scores", score_batch)
    return scores
