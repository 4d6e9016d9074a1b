"""Change sets for applying a batch of payments or reviews to a stored table. Only the affected rows are returned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from flowsieve.functions.common import quoted_columns, is_binary, quoted_col
from flowsieve.operators.skew import lookup
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import StoredTable


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return one row per ``txn_id``, assuming rows that share an id are exact duplicates. Supports streaming input."""
    return feed.dropDuplicates(["txn_id"]) if feed.isStreaming else feed.distinct()


def filter_batch_accounts(account_table: StoredTable, batch: DataFrame) -> DataFrame:
    """Checkpoint the rows for the accounts in a batch, so that outer joins can skip all other accounts."""
    return checkpoint(
        account_table.matching(
            batch.select(explode(array("sender", "receiver")).alias("account"))
        )
    )


def get_new_payments(batch: DataFrame, stored: StoredTable) -> DataFrame:
    """Return the rows of a deduplicated batch whose ``txn_id`` is not stored yet."""
    return batch.join(stored.matching(batch), "txn_id", "left_anti")


def with_history_columns(payments: DataFrame, merge_action: str) -> DataFrame:
    """Add the history table's audit columns, initialized for unreviewed payments."""
    review_defaults = {
        "review_id": expr("bigint(NULL)"),
        "reviewed_at": expr("timestamp(NULL)"),
    }
    return payments.withColumns(
        {"merge_action": lit(merge_action), "old_label": col("label")} | review_defaults
    )


def upsert_payments(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the history rows to upsert for the incoming payments, with a ``merge_action`` of updated or inserted.

    An unchanged payment keeps its review verdict; a modified one does not. Columns that exist only in the feed,
    such as the delivery time, are dropped.
    """
    payload = stored.drop("merge_action", "old_label", "review_id", "reviewed_at")
    incoming = (
        payload.limit(0)
        .unionByName(feed, allowMissingColumns=True)
        .select(*quoted_columns(payload))
    )
    original_cols = [
        col("old_label").alias(name) if name == "label" else quoted_col(name)
        for name in payload.columns
    ]
    existing = stored.select(
        "txn_id", struct("*").alias("_stored"), struct(*original_cols).alias("_before")
    )
    is_unchanged = col("_before").eqNullSafe(struct(*quoted_columns(payload)))
    review_cols = {
        name: when(is_unchanged, col("_stored")[name]).otherwise(col(name))
        for name in ("label", "review_id", "reviewed_at")
    }
    return (
        with_history_columns(deduplicate_feed(incoming), "inserted")
        .join(existing, "txn_id", "left")
        .filter(~is_unchanged | (col("_stored.merge_action") == "kept"))
        .withColumns(
            review_cols
            | {"merge_action": expr("if(_stored IS NULL, 'inserted', 'updated')")}
        )
        .select(*quoted_columns(stored))
    )


def reviewed_payments(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Relabel and return the payments that have a review newer than their stored ``reviewed_at`` and ``review_id``.

    The latest valid review is used: null timestamps sort first, and ties go to the highest id. That review is
    stored with the payment, so the result does not depend on how reviews are ordered or batched.
    """
    latest_reviews = (
        reviews.filter(is_binary(col("label")))
        .groupBy("txn_id")
        .agg(F.max(struct("reviewed_at", "review_id", "label")).alias("verdict"))
    )
    return (
        stored.join(latest_reviews, "txn_id")
        .filter(col("verdict") > struct("reviewed_at", "review_id", "label"))
        .withColumns(
            {
                name: col(f"verdict.{name}")
                for name in ("reviewed_at", "review_id", "label")
            }
        )
        .drop("verdict")
    )


def get_rejected_reviews(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews with an invalid label or an unknown payment, along with the rejection ``reason``."""
    known_ids = stored.select("txn_id", lit(True).alias("is_known"))
    reason = when(~is_binary(col("label")), "bad_label").when(
        col("is_known").isNull(), "unknown_payment"
    )
    return (
        lookup(reviews, known_ids, "txn_id", "review_id", "left")
        .select(*reviews.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def build_merge_log(reassigned: DataFrame, old_components: DataFrame) -> DataFrame:
    """Summarize reassigned accounts as one row per component formed by merging two or more existing ones.

    ``old_components`` holds each component's ``node_count`` and ``flagged_count`` before the merge.
    """
    id_mapping = reassigned.filter("account = old_component_id").select(
        "component_id", "old_component_id"
    )
    added_counts = reassigned.groupBy("component_id").agg(
        count_if(isnull("old_component_id")).alias("new_accounts")
    )
    identity_mapping = added_counts.selectExpr(
        "component_id", "component_id AS old_component_id"
    )
    return (
        id_mapping.unionByName(identity_mapping)
        .join(
            old_components.withColumnRenamed("component_id", "old_component_id"),
            "old_component_id",
        )
        .groupBy("component_id")
        .agg(
            count("*").alias("merged_components"),
            count_if(col("flagged_count") > 0).alias("flagged_components"),
            F.max("node_count").alias("largest_old_size"),
            F.sum("node_count").alias("node_count"),
        )
        .filter(col("merged_components") > 1)
        .join(added_counts, "component_id")
        .withColumn("node_count", col("node_count") + col("new_accounts"))
    )
