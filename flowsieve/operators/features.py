"""Compute the nine graph features: three for the sender's component, and three each for sender and receiver."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from flowsieve.functions.common import quoted_columns, is_binary, safe_divide, total
from flowsieve.operators.centrality import (
    EXACT,
    AccountGraph,
    CentralityMethod,
    path_sums,
    scaled_centrality,
    with_centrality,
)
from flowsieve.operators.components import link_components, with_component_columns
from flowsieve.operators.edges import explode_endpoints, edge_list, linked_payments
from flowsieve.operators.in_task import describe_networks
from flowsieve.operators.skew import HotKeys, Key, find_hot_keys, lookup, lookup_ends
from flowsieve.operators.timeline import SplitPoint, filter_payments_between, time_split
from flowsieve.schema import GRAPH_FEATURES
from flowsieve.session import (
    rows_per_task,
    run_concurrently,
    small_table_threshold,
    task_count,
)
from flowsieve.sources.scratch import checkpoint, release_checkpoints

GROUP_FEATURES = ("group_node_count", "group_edge_count", "group_bidirect_ratio")
NODE_FEATURES = ("degree", "closeness", "betweenness")

_ENDPOINT_COLUMNS = ("sender", "receiver")
_ACCOUNT_COLUMNS = ("account", "component_id", *GROUP_FEATURES, *NODE_FEATURES)
_TASK_FEATURES_SCHEMA = (
    "account string, component_id string, degree long, node_count long, edge_count long, two_way_pairs long,"
    " reach_count long, distance_sum long, searched_share double, drained_share double"
)


def compute_group_features(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute each component's account count, distinct edge count and fraction of reciprocated edges.

    A self-loop counts as an edge but never as reciprocated.
    """
    per_account = (
        edges.groupBy(least("src", "dst").alias("account"), greatest("src", "dst"))
        .count()
        .groupBy("account")
        .agg(
            F.sum("count").alias("edges"),
            count_if(col("count") == 2).alias("two_way_pairs"),
        )
    )
    return (
        assignment.join(per_account, "account", "left")
        .groupBy("component_id")
        .agg(
            count("*").alias("group_node_count"),
            F.sum("edges").alias("group_edge_count"),
            safe_divide(2 * F.sum("two_way_pairs"), F.sum("edges")).alias(
                "group_bidirect_ratio"
            ),
        )
    )


def account_features(
    payments: DataFrame, method: CentralityMethod = EXACT, copies: Column | int = 1
) -> DataFrame:
    """Return one row per account with its component ID, component features, degree, closeness and betweenness.

    ``copies`` is the number of payments that each input row represents.
    """
    weighted_edges = edge_list(payments, lit(copies).alias("txn_count"))
    edges = checkpoint(weighted_edges.groupBy("src", "dst").agg(total("txn_count")))
    spark = payments.sparkSession
    edge_count = edges.count()
    if method != EXACT or edge_count <= small_table_threshold(spark):
        return _features_by_joins(edges, method)

    # The hash is smaller than the component ID. Collisions are harmless: those components just take the same code path.
    assignment = link_components(edges).withColumn("network", xxhash64("component_id"))
    senders = assignment.selectExpr("account AS src", "network")
    keyed_edges = checkpoint(
        lookup(edges, senders, "src", "dst", dimension_rows=senders.count())
    )
    # Up to this threshold, all pairs of a component's edges fit in one task.
    large_sizes = (
        keyed_edges.groupBy("network")
        .count()
        .filter(col("count") > math.isqrt(rows_per_task(spark)))
    )
    large_components, hot = run_concurrently(
        spark,
        lambda: checkpoint(large_sizes),
        lambda: find_hot_keys(keyed_edges, "network"),
    )
    if large_components.isEmpty():
        return _compute_features_by_region(keyed_edges, edge_count)

    def filter_large(df: DataFrame, salt_key: Key) -> DataFrame:
        return checkpoint(
            lookup(df, large_components, "network", salt_key, "left_semi", hot).drop(
                "network"
            )
        )

    small_component_features, large_component_features = run_concurrently(
        spark,
        lambda: _compute_features_by_region(
            lookup(
                keyed_edges,
                large_components,
                "network",
                ("src", "dst"),
                "left_anti",
                hot,
            ),
            edge_count,
        ),
        lambda: _features_by_joins(
            filter_large(keyed_edges, ("src", "dst")),
            method,
            filter_large(assignment, "account"),
        ),
    )
    release_checkpoints(edges, keyed_edges)
    return small_component_features.unionByName(large_component_features)


def _compute_features_by_region(edges: DataFrame, at_most: int) -> DataFrame:
    """Bucket small components into regions of bounded size and compute all their features with a single shuffle."""
    spark = edges.sparkSession
    num_tasks = task_count(spark, at_most)
    num_regions = num_tasks * math.ceil(
        at_most / small_table_threshold(spark) / num_tasks
    )
    account_stats = (
        edges.select(
            "src",
            "dst",
            "txn_count",
            pmod("network", lit(num_regions)).cast("int").alias("region"),
        )
        .repartitionById(num_tasks, "region")
        .groupBy("region")
        .applyInArrow(describe_networks, _TASK_FEATURES_SCHEMA)
        .withColumns(
            {
                "group_node_count": col("node_count"),
                "group_edge_count": col("edge_count"),
                "group_bidirect_ratio": safe_divide(
                    2 * col("two_way_pairs"), col("edge_count")
                ),
                # Round as in ``path_search.aggregate_path_sums`` so that both code paths give identical results.
                "path_share": expr(
                    "double(round(CAST(searched_share AS DECIMAL(38, 14)), 12)) + drained_share"
                ),
            }
        )
    )
    return checkpoint(
        scaled_centrality(account_stats, col("node_count")).select(*_ACCOUNT_COLUMNS)
    )


def _features_by_joins(
    edges: DataFrame, method: CentralityMethod, known: DataFrame | None = None
) -> DataFrame:
    """Compute features from checkpointed edges using joins, which supports components of any size.

    ``known`` is an optional precomputed component assignment.
    """
    graph = AccountGraph.of(edges, known)

    def compute_account_stats() -> DataFrame:
        assignment = graph.assignment
        degrees = (
            explode_endpoints(edges, "txn_count")
            .groupBy("account")
            .agg(F.sum("txn_count").alias("degree"))
        )
        return checkpoint(
            with_component_columns(
                assignment, compute_group_features(edges, assignment)
            ).join(degrees, "account")
        )

    account_stats, sums = run_concurrently(
        edges.sparkSession, compute_account_stats, lambda: path_sums(graph, method)
    )
    features = with_centrality(account_stats, sums, col("group_node_count"))
    return checkpoint(features.select(*_ACCOUNT_COLUMNS))


def find_hot_accounts(payments: DataFrame) -> HotKeys:
    """Find the accounts that send or receive too many payments for a single task."""
    return find_hot_keys(payments, *_ENDPOINT_COLUMNS)


def enrich_transactions(
    payments: DataFrame,
    features: DataFrame,
    with_component: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the nine graph features to every payment, preserving other columns. Unknown accounts get zeros.

    ``with_component`` also adds the sender's ``component_id``, falling back to the receiver's. The payments are
    scanned twice unless their ``hot`` accounts are provided.
    """
    payments = payments.drop(*GRAPH_FEATURES)
    prefixed_features = features.withColumnsRenamed(
        {name: f"_feature_{name}" for name in features.drop("account").columns}
    )
    feature_cols = {name: col(f"sender__feature_{name}") for name in GROUP_FEATURES}
    feature_cols |= {
        f"{endpoint}_{name}": col(f"{endpoint}__feature_{name}")
        for name in NODE_FEATURES
        for endpoint in _ENDPOINT_COLUMNS
    }
    component = coalesce(
        *(f"{endpoint}__feature_component_id" for endpoint in _ENDPOINT_COLUMNS)
    ).alias("component_id")
    return lookup_ends(
        payments,
        prefixed_features,
        _ENDPOINT_COLUMNS[::-1],
        "txn_id",
        "left",
        hot,
        account_rows=features.count(),
    ).select(
        *quoted_columns(payments),
        *(coalesce(feature_cols[name], lit(0)).alias(name) for name in GRAPH_FEATURES),
        *([component] if with_component else []),
    )


def enrich_from_history(payments: DataFrame, split_point: SplitPoint) -> DataFrame:
    """Add features computed as of the split point, to prevent leakage from later payments."""
    return enrich_transactions(
        payments, account_features(filter_payments_between(payments, None, split_point))
    )


def split_and_enrich(payments: DataFrame, split_point: SplitPoint) -> DataFrame:
    """Add ``is_train`` and the features computed from the training period."""
    train_features, hot = run_concurrently(
        payments.sparkSession,
        lambda: account_features(filter_payments_between(payments, None, split_point)),
        lambda: find_hot_accounts(payments),
    )
    # Split first so that the date and time columns can be pruned before the joins when only ``is_train`` is needed.
    split_payments = time_split(payments, split_point)
    enriched = enrich_transactions(split_payments, train_features, hot=hot)
    split_cols = split_payments.columns[len(payments.columns) :]
    return enriched.select(*quoted_columns(enriched.drop(*split_cols)), *split_cols)


def profile_by_label(enriched: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each graph feature for clean and flagged linked payments."""
    summaries = (
        struct(
            lit(name).alias("feature_name"),
            avg(name).alias("mean_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in GRAPH_FEATURES
    )
    return (
        linked_payments(enriched)
        .filter(is_binary(col("label")))
        .groupBy("label")
        .agg(count("*").alias("row_count"), array(*summaries).alias("summaries"))
        .select("label", "row_count", inline("summaries"))
        .select(
            "feature_name", "label", "row_count", "mean_value", "min_value", "max_value"
        )
    )
