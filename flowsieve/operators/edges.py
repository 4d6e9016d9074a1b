"""Represent payments as a directed graph.

An *edge* is a distinct ordered pair of accounts, ``src`` and ``dst``, and may represent many payments.
Account IDs are compared as exact strings: ``007`` is not ``7``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, when

from flowsieve.arguments import require_one_of
from flowsieve.functions.common import has_both_accounts, is_flagged, total

EDGE_POLICIES = ("last", "any")


def linked_payments(payments: DataFrame) -> DataFrame:
    """Return payments that have both a sender and a receiver, since an edge requires both."""
    return payments.filter(has_both_accounts())


def flagged_transactions(payments: DataFrame) -> DataFrame:
    """Return the payments labelled as laundering."""
    return payments.filter(col("label") == 1)


def edge_list(payments: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return ``src``, ``dst`` and ``extra_cols`` for each linked payment, keeping duplicates and self-loops."""
    return linked_payments(payments).select(
        col("sender").alias("src"), col("receiver").alias("dst"), *extra_cols
    )


def distinct_edges(payments: DataFrame) -> DataFrame:
    return edge_list(payments).distinct()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("src") != col("dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def explode_endpoints(edges: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Explode each edge into one row per endpoint, with ``account``, ``counterparty`` and ``is_sent``."""
    endpoints = expr(
        "inline(array(struct(src AS account, dst AS counterparty, true AS is_sent),"
        " struct(dst AS account, src AS counterparty, false AS is_sent)))"
    )
    return edges.select(endpoints, *extra_cols)


def accounts(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct combinations of endpoint account and ``extra_cols``."""
    return (
        explode_endpoints(edges, *extra_cols).select("account", *extra_cols).distinct()
    )


def collapse_edges(payments: DataFrame) -> DataFrame:
    """Aggregate payments per edge: total and flagged counts, and the ID and label of the last in input order."""
    return (
        edge_list(payments, "txn_id", "label")
        .groupBy("src", "dst")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_flagged()).alias("flagged_count"),
            F.max("txn_id").alias("last_txn_id"),
            max_by("label", "txn_id").alias("last_label"),
        )
    )


def merge_collapsed_edges(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``collapse_edges`` results of two disjoint sets of payments into the result for their union."""
    return (
        left.unionByName(right)
        .groupBy("src", "dst")
        .agg(
            total("txn_count"),
            total("flagged_count"),
            F.max("last_txn_id").alias("last_txn_id"),
            max_by("last_label", "last_txn_id").alias("last_label"),
        )
    )


def classify_edges(edges: DataFrame, policy: str = "last") -> DataFrame:
    """Add ``edge_class`` (flagged, clean or unknown) and ``hides_flag`` to collapsed edges.

    The ``last`` policy uses the label of the last payment, so a clean payment masks earlier laundering.
    The ``any`` policy flags an edge if any of its payments is flagged.
    """
    require_one_of(EDGE_POLICIES, policy=policy)
    ever_flagged = col("flagged_count") > 0
    flagged = ever_flagged if policy == "any" else col("last_label").eqNullSafe(1)
    edge_class = (
        when(flagged, "flagged")
        .when(col("last_label") == 0, "clean")
        .otherwise("unknown")
    )
    return edges.withColumns(
        {"edge_class": edge_class, "hides_flag": ever_flagged & ~flagged}
    )


def flagged_edges(classified_edges: DataFrame) -> DataFrame:
    return classified_edges.filter(col("edge_class") == "flagged")
