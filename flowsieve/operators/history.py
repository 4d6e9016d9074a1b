"""Compute point-in-time graph features and audit the temporal leakage caused by using the full graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, rank, when

from flowsieve.operators.components import link_components, with_node_count
from flowsieve.operators.edges import (
    explode_endpoints,
    edge_list,
    reverse_edges,
    drop_self_loops,
)
from flowsieve.operators.ordering import with_running_totals
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup
from flowsieve.operators.timeline import SplitPoint, time_split, filter_timed_links
from flowsieve.session import map_concurrently
from flowsieve.sources.scratch import checkpoint


def compute_degrees_before_payment(payments: DataFrame) -> DataFrame:
    """For each timestamped payment, compute both accounts' prior degrees and whether the reverse edge existed.

    Only payments from strictly earlier seconds are counted.
    """
    edges = checkpoint(edge_list(filter_timed_links(payments), "txn_id", "event_epoch"))
    hot = find_hot_keys(edges, "src", "dst", ("src", "dst"))
    endpoints = _with_prior_row_count(
        explode_endpoints(edges, "txn_id", "event_epoch").drop("counterparty"), hot
    )
    degrees = endpoints.selectExpr(
        "txn_id",
        "if(is_sent, earlier, 0) AS sent",
        "if(is_sent, 0, earlier) AS received",
    )
    first_seen = (
        drop_self_loops(edges)
        .groupBy("src", "dst")
        .agg(F.min("event_epoch").alias("since"))
    )
    reciprocal = lookup(
        edges, reverse_edges(first_seen), ("src", "dst"), "txn_id", hot=hot
    ).filter("since < event_epoch")
    return (
        degrees.unionByName(
            reciprocal.select("txn_id", "since"), allowMissingColumns=True
        )
        .groupBy("txn_id")
        .agg(
            F.sum("sent").alias("sender_degree"),
            F.sum("received").alias("receiver_degree"),
            (count("since") > 0).alias("reverse_seen"),
        )
    )


def _with_prior_row_count(endpoints: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``earlier``, the account's row count in prior seconds. Hot accounts bypass the window to avoid skew."""
    is_hot = hot.is_hot("account")
    account_window = Window.partitionBy("account").orderBy("event_epoch")
    non_hot_rows = endpoints.filter(~is_hot).withColumn(
        "earlier", rank().over(account_window) - 1
    )
    if not hot:
        return non_hot_rows
    hot_rows = endpoints.filter(is_hot)
    per_second = hot_rows.groupBy("account", "event_epoch").count()
    running_totals = with_running_totals(
        per_second, {"so_far": col("count")}, ["event_epoch"], ["account"]
    )
    prior_counts = running_totals.selectExpr(
        "account", "event_epoch", "so_far - count AS earlier"
    )
    return non_hot_rows.unionByName(
        lookup(hot_rows, prior_counts, ("account", "event_epoch"), "txn_id")
    )


def audit_leakage(payments: DataFrame, split_point: SplitPoint) -> DataFrame:
    """Count the train and test payments whose sender or edge differs between the training and full graphs."""
    edges = checkpoint(
        edge_list(time_split(payments, split_point), "is_train")
        .groupBy("src", "dst")
        .agg(
            count_if("is_train").alias("train"),
            count_if(~col("is_train")).alias("test"),
        )
    )
    train_component_sizes, full_component_sizes = map_concurrently(
        payments.sparkSession,
        lambda graph: with_node_count(link_components(graph)),
        [edges.filter("train > 0"), edges],
    )
    per_account = (
        explode_endpoints(edges, "train", "test")
        .groupBy("account")
        .agg(
            expr("sum(train) FILTER (WHERE is_sent) AS sent_in_train"),
            expr("sum(test) FILTER (WHERE is_sent) AS sent_in_test"),
            expr("sum(test) FILTER (WHERE is_sent AND train = 0) AS sent_on_new_edges"),
            expr("sum(train) = 0 AS is_unseen"),
            expr("sum(test) > 0 AS degree_changed"),
        )
        .join(
            full_component_sizes.selectExpr("account", "node_count AS size_now"),
            "account",
        )
        .join(
            train_component_sizes.selectExpr("account", "node_count AS size_then"),
            "account",
            "left",
        )
    )

    def sum_if(condition: Column, count_col: str = "rows") -> Column:
        return coalesce(F.sum(when(condition, col(count_col))), lit(0))

    return (
        per_account.selectExpr(
            "*",
            "stack(2, true, sent_in_train, false, sent_in_test) AS (is_train, rows)",
        )
        .filter(col("rows") > 0)
        .groupBy("is_train")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(col("is_unseen")).alias("unseen_sender_rows"),
            sum_if(~col("is_train"), "sent_on_new_edges").alias("unseen_edge_rows"),
            sum_if(~col("size_then").eqNullSafe(col("size_now"))).alias(
                "size_changed_rows"
            ),
            sum_if(col("degree_changed")).alias("degree_changed_rows"),
        )
    )
