"""Incremental updates to stored tables. Each update is idempotent and writes only the changed rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from flowsieve.operators import changes
from flowsieve.operators.components import connected_components, merge_links
from flowsieve.operators.edges import linked_payments
from flowsieve.operators.features import account_features
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import StoredTable, publish
from flowsieve.sources.tables import read_label_reviews, read_transactions

_LINK_COLUMNS = ("txn_id", "sender", "receiver")


def _history_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/payments", key=["txn_id"])


class StoredComponents:
    """The stored account-to-component ``assignment``. Each batch reads only the affected parts of the table.

    When one component is merged into another, its accounts are looked up in ``members``, an append-only log of
    assignments keyed by component. Stale rows are harmless because the old component id is never queried again.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.assignment = StoredTable(spark, f"{output}/components", key=["account"])
        self._members = StoredTable(spark, f"{output}/members", key=["component_id"])

    def replace(self, payments: DataFrame) -> DataFrame:
        components = connected_components(payments)
        if self._members.exists():
            self._members.replace(components)
        return self.assignment.replace(components)

    def merge(self, payments: DataFrame, batch_id: str | None = None) -> None:
        if not self.assignment.exists():
            self.assignment.upsert(connected_components(payments), batch_id)
            return
        self._members.read_or_build(self.assignment.read)
        changed = merge_links(
            payments,
            self.assignment.matching,
            lambda ids: self._members.matching(ids).distinct(),
        )
        changed = checkpoint(changed.drop("old_component_id"))
        # Write the log first: if the job fails between the writes, a retry finds the same changes and applies them.
        self._members.append(changed, batch_id)
        self.assignment.upsert(changed, batch_id)


class StoredFeatures:
    """The stored account ``features``. Each batch reads only the features of the affected components.

    Two lookup tables, built by the first update, support this: accounts by component (as in ``StoredComponents``)
    and links by sender, in addition to the links keyed by id. The by-sender table aggregates each sender-receiver pair
    into one row with a count. Only payments added by an update keep their ids, so that a retry can detect them.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.features = StoredTable(
            spark, f"{output}/account_features", key=["account"]
        )
        self._links = StoredTable(spark, f"{output}/links", key=["txn_id"])
        self._members = StoredTable(
            spark, f"{output}/accounts_by_network", key=["component_id"]
        )
        self._sent = StoredTable(spark, f"{output}/links_by_sender", key=["sender"])

    def replace(self, payments: DataFrame) -> DataFrame:
        self._links.replace_laid_out(payments.select(*_LINK_COLUMNS))
        features = self.features.replace_laid_out(
            account_features(payments).withColumn("is_refreshed", lit(False))
        )
        for table, build in self._lookups():
            if table.exists():
                table.replace_laid_out(build())
        return features

    def merge(self, payments: DataFrame) -> None:
        new_links = checkpoint(
            changes.get_new_payments(
                changes.deduplicate_feed(payments.select(*_LINK_COLUMNS)), self._links
            )
        )
        if new_links.isEmpty():
            return
        backfills = [
            partial(table.replace_laid_out, build())
            for table, build in self._lookups()
            if not table.exists()
        ]
        run_concurrently(new_links.sparkSession, *backfills)
        affected_accounts = changes.filter_batch_accounts(
            self.features, linked_payments(new_links)
        )
        members = checkpoint(self._members.matching(affected_accounts).distinct())
        existing = checkpoint(
            self._sent.matching(members.selectExpr("account AS sender"))
        )
        inserts = checkpoint(
            linked_payments(new_links)
            .join(existing, "txn_id", "left_anti")
            .selectExpr("*", "1L AS txn_count")
        )
        links = existing.unionByName(inserts, allowMissingColumns=True)
        refreshed = account_features(links, copies=coalesce("txn_count", lit(1)))
        # Write the ids last: if the job fails midway, a retry still treats the payments as new and finishes the writes.
        self._members.append(
            refreshed.select(*members.columns).join(
                members, members.columns, "left_anti"
            )
        )
        self.features.upsert(refreshed.withColumn("is_refreshed", lit(True)))
        self._sent.append(inserts)
        self._links.append(new_links)

    def _lookups(self) -> list[tuple[StoredTable, Callable[[], DataFrame]]]:
        return [
            (
                self._members,
                lambda: self.features.read().select("account", "component_id"),
            ),
            (self._sent, self._counted_pairs),
        ]

    def _counted_pairs(self) -> DataFrame:
        pairs = (
            linked_payments(self._links.read())
            .groupBy("sender", "receiver")
            .agg(count("*").alias("txn_count"))
        )
        return checkpoint(pairs.selectExpr("bigint(NULL) AS txn_id", "*"))


def store_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the ``payments`` history table, which later deliveries and label reviews update."""
    return _history_table(spark, output).replace_laid_out(
        changes.with_history_columns(read_transactions(spark, source), "kept")
    )


def merge_feed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert delivered payments into the stored history by transaction id.

    A payment that is redelivered unchanged keeps its reviewed label.
    """
    history = _history_table(spark, output)
    feed = read_transactions(spark, source)
    history.upsert(changes.upsert_payments(history.matching(feed), feed))
    return history.read()


def apply_reviews(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply the latest label review to each stored payment, preserving the original label as ``old_label``.

    Publishes rejected reviews as ``unusable_reviews``.
    """
    history = _history_table(spark, output)
    reviews = read_label_reviews(spark, source)
    matched_payments = history.matching(reviews)
    run_concurrently(
        spark,
        lambda: history.upsert(changes.reviewed_payments(matched_payments, reviews)),
        lambda: publish(
            changes.get_rejected_reviews(matched_payments, reviews),
            output,
            "unusable_reviews",
        ),
    )
    return history.read()


def store_components(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each account's connected component to the ``components`` table."""
    return StoredComponents(spark, output).replace(read_transactions(spark, source))


def update_components(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge a batch of payments into the stored ``components`` without reprocessing earlier payments."""
    components = StoredComponents(spark, output)
    components.merge(read_transactions(spark, source))
    return components.assignment.read()


def store_account_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each account's graph features to ``account_features``, along with the underlying ``links``."""
    return StoredFeatures(spark, output).replace(read_transactions(spark, source))


def update_account_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Recompute the stored ``account_features`` for only the components affected by a batch of payments.

    Their accounts are marked ``is_refreshed``. Payments whose id is already stored are skipped.
    """
    feature_store = StoredFeatures(spark, output)
    feature_store.merge(read_transactions(spark, source))
    return feature_store.features.read()
