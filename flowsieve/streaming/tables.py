"""Tables updated incrementally from the feed. Results do not depend on batching, arrival order or restarts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, when

from flowsieve.functions.common import is_flagged, rejection_reason
from flowsieve.functions.times import SECONDS_PER_DAY, event_epoch, utc_day
from flowsieve.jobs.updates import StoredComponents
from flowsieve.operators.changes import deduplicate_feed, get_new_payments
from flowsieve.operators.degrees import account_degrees, account_roles
from flowsieve.operators.edges import collapse_edges, merge_collapsed_edges
from flowsieve.operators.timeline import with_event_epoch
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import StoredTable
from flowsieve.sources.tables import read_transactions
from flowsieve.streaming.feed import Feed

LATE_AFTER_SECONDS = SECONDS_PER_DAY


class IngestTables(NamedTuple):
    accepted: StoredTable
    quarantine: StoredTable


def land_feed(spark: SparkSession, feed: Feed, output: str) -> IngestTables:
    """Ingest deduplicated payments into ``payments``, or into ``quarantine`` with a rejection reason."""
    tables = IngestTables(
        StoredTable(spark, f"{output}/payments"),
        StoredTable(spark, f"{output}/quarantine"),
    )

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        tables.accepted.append(
            batch_df.filter("reason IS NULL").drop("reason"), batch_name
        )
        tables.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_name)

    derived_columns = {
        "event_time": timestamp_seconds(event_epoch()),
        "reason": rejection_reason(),
    }
    feed.process(
        deduplicate_feed(feed.read(spark)).withColumns(derived_columns),
        output,
        "payments",
        ingest_batch,
    )
    return tables


def track_components(spark: SparkSession, feed: Feed, output: str) -> StoredTable:
    """Maintain the ``components`` table, merging connected components when a payment links them.

    Merging an edge is idempotent, so this stream is stateless.
    """
    components = StoredComponents(spark, output)
    feed.process(
        feed.read(spark).select("sender", "receiver"),
        output,
        "components",
        components.merge,
    )
    return components.assignment


def track_degrees(spark: SparkSession, feed: Feed, output: str) -> StoredTable:
    """Maintain each account's counts of received and sent payments in ``degrees``."""
    degrees = StoredTable(spark, f"{output}/degrees", key=["account"])
    payments = deduplicate_feed(
        feed.read(spark).select("txn_id", "sender", "receiver", "posted_at")
    )
    counts_df = account_degrees(payments, F.max("posted_at").alias("last_posted_at"))
    feed.process(
        account_roles(counts_df), output, "degrees", degrees.upsert, mode="update"
    )
    return degrees


def track_edges(
    spark: SparkSession, feed: Feed, history: str, output: str
) -> StoredTable:
    """Maintain the ``edges`` table, bootstrapped from the history. Payments in ``history_ids`` are skipped."""
    stream_df = deduplicate_feed(
        feed.read(spark).select("txn_id", "sender", "receiver", "label")
    )
    history_df = read_transactions(spark, history)
    edges = StoredTable(spark, f"{output}/edges", key=["src", "dst"])
    history_ids = StoredTable(spark, f"{output}/history_ids", key=["txn_id"])
    run_concurrently(
        spark,
        lambda: edges.read_or_build(lambda: collapse_edges(history_df)),
        lambda: history_ids.read_or_build(lambda: history_df.select("txn_id")),
    )

    def upsert_edges(batch_df: DataFrame, batch_name: str) -> None:
        new_edges_df = checkpoint(
            collapse_edges(get_new_payments(batch_df, history_ids))
        )
        edges.upsert(
            merge_collapsed_edges(edges.matching(new_edges_df), new_edges_df),
            batch_name,
        )

    feed.process(stream_df, output, "edges", upsert_edges)
    return edges


def track_days(spark: SparkSession, feed: Feed, output: str) -> StoredTable:
    """Maintain payment counts per event day in ``days``, updating past days when late payments arrive."""
    days = StoredTable(spark, f"{output}/days", key=["event_day"])
    epoch = col("event_epoch")
    flagged_time = when(is_flagged(), timestamp_seconds(epoch))
    payments = (
        with_event_epoch(feed.read(spark))
        .filter(epoch.isNotNull())
        .select("txn_id", epoch, "label", "posted_at")
    )
    counts_df = (
        deduplicate_feed(payments)
        .groupBy(utc_day(epoch).alias("event_day"))
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged()).alias("flagged_count"),
            count_if(
                col("posted_at") > timestamp_seconds(epoch + LATE_AFTER_SECONDS)
            ).alias("late_count"),
            F.min(flagged_time).alias("first_flagged"),
            F.max(flagged_time).alias("last_flagged"),
        )
    )
    feed.process(counts_df, output, "days", days.upsert, mode="update")
    return days
