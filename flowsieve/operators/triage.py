"""Per-component statistics and rankings for prioritizing investigations.

Payments are aggregated per account before joining the component assignment, so these joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    sort_array,
    when,
)

from flowsieve.arguments import require_at_least
from flowsieve.functions.common import is_flagged, total
from flowsieve.functions.times import event_timestamp
from flowsieve.operators.components import component_sizes
from flowsieve.operators.degrees import account_degrees, account_roles
from flowsieve.operators.edges import (
    classify_edges,
    explode_endpoints,
    flagged_transactions,
    linked_payments,
)
from flowsieve.operators.ordering import with_row_number
from flowsieve.sources.local import create_small_dataframe


def summarize_component_flags(payments: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each component's size and the count, lowest ``txn_id`` and time range of its flagged payments."""
    sender_stats = (
        flagged_transactions(linked_payments(payments))
        .select(
            col("sender").alias("account"), "txn_id", event_timestamp().alias("time")
        )
        .groupBy("account")
        .agg(
            F.count("*").alias("flagged_count"),
            F.count("time").alias("timed_count"),
            F.min("txn_id").alias("first_txn_id"),
            F.min("time").alias("first_flagged"),
            F.max("time").alias("last_flagged"),
        )
    )
    return (
        assignment.join(sender_stats, "account", "left")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("node_count"),
            total("flagged_count"),
            total("timed_count"),
            F.min("first_txn_id").alias("first_txn_id"),
            F.min("first_flagged").alias("first_flagged"),
            F.max("last_flagged").alias("last_flagged"),
        )
    )


def count_component_roles(payments: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count the accounts, sources (send only) and sinks (receive only) in each component."""
    return (
        assignment.join(account_roles(account_degrees(payments)), "account")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("node_count"),
            count_if("is_source").alias("source_count"),
            count_if("is_sink").alias("sink_count"),
        )
    )


def compute_subgraph_stats(
    edges: DataFrame, assignment: DataFrame, policy: str = "last"
) -> DataFrame:
    """Count each component's accounts, payments, and collapsed edges by class."""
    sender_stats = (
        classify_edges(edges, policy)
        .groupBy(col("src").alias("account"))
        .agg(
            total("txn_count"),
            F.count("*").alias("edge_count"),
            count_if(col("edge_class") == "flagged").alias("flagged_edges"),
            count_if(col("edge_class") == "clean").alias("clean_edges"),
            count_if(col("flagged_count") > 0).alias("ever_flagged_edges"),
        )
    )
    return (
        assignment.join(sender_stats, "account", "left")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("node_count"),
            *map(total, sender_stats.drop("account").columns),
        )
    )


def number_components(components: DataFrame) -> DataFrame:
    """Add a 1-based ``component_no``, ordered by ``component_id``, to a table with one row per component."""
    return with_row_number(components, "component_no", ["component_id"])


def rank_by_size(components: DataFrame) -> DataFrame:
    """Add ``size_position``, ordering by size descending and breaking ties by ``component_id``."""
    return with_row_number(
        components, "size_position", [desc("node_count"), "component_id"]
    )


def rank_by_flagged(components: DataFrame) -> DataFrame:
    """Return flagged components with ``flagged_position``, by flagged count descending, then ``first_txn_id``."""
    flagged = components.filter(col("flagged_count") > 0)
    return with_row_number(
        flagged, "flagged_position", [desc("flagged_count"), "first_txn_id"]
    )


def _with_size_rank(components: DataFrame, n: int) -> DataFrame:
    """Add ``size_rank``, or null if it exceeds ``n``. Only the ``n`` largest distinct sizes are collected."""
    require_at_least(1, n=n)
    ranks, cumulative_count = [], 0
    for size, count in (
        components.groupBy("node_count").count().orderBy(desc("node_count")).take(n)
    ):
        if cumulative_count < n:
            ranks.append((size, cumulative_count + 1))
        cumulative_count += count
    top_sizes = create_small_dataframe(
        components.sparkSession, ranks, "node_count long, size_rank long"
    )
    return components.join(broadcast(top_sizes), "node_count", "left")


def top_components(components: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest components, including ties, with their ``size_rank``."""
    ranked = _with_size_rank(components, n)
    return ranked.filter(col("size_rank").isNotNull()).select(
        *components.columns, "size_rank"
    )


def compute_summary_stats(components: DataFrame, n: int) -> DataFrame:
    """Return one row of component and laundering counts, overall and for the ``n`` largest components."""
    is_top = col("size_rank").isNotNull()
    flagged_count = col("flagged_count")
    return (
        _with_size_rank(components, n)
        .withColumns(
            {
                "account_count": col("node_count"),
                "top_flagged_count": when(is_top, flagged_count),
            }
        )
        .agg(
            total("account_count"),
            F.count("*").alias("component_count"),
            total("flagged_count"),
            count_if(flagged_count > 0).alias("flagged_components"),
            count_if(is_top).alias("top_components"),
            total("top_flagged_count"),
            count_if(is_top & (flagged_count == 0)).alias("top_without_flagged"),
        )
    )


def paginate_members(assignment: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return each component's sorted accounts as comma-separated strings, paginated to bound the row size."""
    require_at_least(1, page_size=page_size)
    return (
        with_row_number(
            assignment, "position", ["account"], partition_by=["component_id"]
        )
        .groupBy(
            "component_id", expr(f"(position - 1) DIV {page_size} + 1").alias("page_no")
        )
        .agg(
            F.count("*").alias("member_count"),
            array_join(sort_array(collect_list("account")), ",").alias("members"),
        )
    )


def build_visualization_tables(
    classified_edges: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Build node and edge tables for visualization. A node is flagged if any incident edge is flagged."""
    edges = classified_edges.select(
        "src", "dst", (col("edge_class") == "flagged").alias("is_flagged"), *extra_cols
    )
    endpoints = explode_endpoints(edges, "is_flagged", *extra_cols)
    return (
        endpoints.groupBy("account", *extra_cols).agg(
            F.max("is_flagged").alias("is_flagged")
        ),
        edges,
    )


def build_alert_queues(
    payments: DataFrame, assignment: DataFrame, monitor_scores: DataFrame
) -> DataFrame:
    """For each monitor, rank the components in which it raised alerts by alert count descending."""
    alerts = (
        monitor_scores.filter(col("prediction") == 1)
        .select("monitor", "txn_id")
        .distinct()
    )
    component_stats = (
        alerts.join(linked_payments(payments), "txn_id")
        .groupBy("monitor", col("sender").alias("account"))
        .agg(
            F.count("*").alias("alert_count"),
            count_if(is_flagged()).alias("confirmed_count"),
        )
        .join(assignment, "account")
        .groupBy("monitor", "component_id")
        .agg(total("alert_count"), total("confirmed_count"))
        .join(component_sizes(assignment), "component_id")
        .select(
            "monitor", "component_id", "alert_count", "confirmed_count", "node_count"
        )
    )
    return with_row_number(
        component_stats,
        "queue_position",
        [desc("alert_count"), "component_id"],
        ["monitor"],
    )
