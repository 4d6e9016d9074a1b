"""Connected components of subgraphs: laundering rings, subgroups without hubs, and per-location silos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    timestamp_seconds,
)

from flowsieve.functions.common import total
from flowsieve.functions.times import event_epoch
from flowsieve.operators.components import (
    connected_components,
    link_components,
    scoped_components,
    with_node_count,
)
from flowsieve.operators.edges import (
    distinct_edges,
    explode_endpoints,
    edge_list,
    flagged_transactions,
    linked_payments,
    drop_self_loops,
)
from flowsieve.operators.skew import lookup_ends
from flowsieve.session import map_concurrently, run_concurrently
from flowsieve.sources.scratch import checkpoint


def find_laundering_rings(payments: DataFrame) -> DataFrame:
    """Return the connected components of the flagged subgraph, each with its component in the full graph."""
    flagged = flagged_transactions(linked_payments(payments))
    rings, components = map_concurrently(
        payments.sparkSession, connected_components, [flagged, payments]
    )
    sender_stats = (
        flagged.select(
            col("sender").alias("account"),
            timestamp_seconds(event_epoch()).alias("time"),
        )
        .groupBy("account")
        .agg(
            count("*").alias("flagged_count"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )
    ring_stats = (
        rings.join(sender_stats, "account", "left")
        .groupBy(col("component_id").alias("ring_id"))
        .agg(
            count("*").alias("account_count"),
            total("flagged_count"),
            F.min("first").alias("first_flagged"),
            F.max("last").alias("last_flagged"),
        )
    )
    return components.withColumnRenamed("account", "ring_id").join(
        ring_stats, "ring_id"
    )


def find_subgroups_without_hubs(
    payments: DataFrame, max_counterparties: int = 50
) -> DataFrame:
    """Return each account's component, and its subgroup after removing edges incident to hubs.

    A hub has more than ``max_counterparties`` distinct counterparties and forms a singleton subgroup.
    """
    edges = checkpoint(distinct_edges(payments))
    counterparties = (
        explode_endpoints(drop_self_loops(edges))
        .select("account", "counterparty")
        .distinct()
    )
    hubs = checkpoint(
        counterparties.groupBy("account")
        .count()
        .filter(col("count") > max_counterparties)
    )
    components, subgroups = run_concurrently(
        payments.sparkSession,
        lambda: link_components(edges),
        lambda: with_node_count(
            link_components(checkpoint(lookup_ends(edges, hubs, how="left_anti")))
        ),
    )
    return (
        components.join(
            subgroups.withColumnRenamed("component_id", "subgroup_id"),
            "account",
            "left",
        )
        .join(hubs, "account", "left")
        .selectExpr(
            "account",
            "count IS NOT NULL AS is_hub",
            "component_id",
            "coalesce(subgroup_id, account) AS subgroup_id",
            "coalesce(node_count, 1) AS subgroup_size",
        )
    )


def compare_location_silos(payments: DataFrame) -> DataFrame:
    """Compare the components of each bank location's own payments with those of the pooled data."""
    locations = array_distinct(
        array_compact(array("sender_location", "receiver_location"))
    )
    edges = checkpoint(
        edge_list(payments, explode(locations).alias("bank_location"))
        .groupBy("bank_location", "src", "dst")
        .agg(count("*").alias("txn_count"))
    )
    silo_components, pooled_components = run_concurrently(
        payments.sparkSession,
        lambda: scoped_components(edges, "bank_location"),
        lambda: connected_components(payments),
    )
    # Each silo component is contained in one pooled component, so its smallest account can serve as the join key.
    location_stats = (
        silo_components.groupBy("bank_location", col("component_id").alias("account"))
        .agg(count("*").alias("size"))
        .join(pooled_components, "account")
        .groupBy("bank_location")
        .agg(
            F.sum("size").alias("account_count"),
            count("*").alias("silo_components"),
            F.max("size").alias("largest_silo_size"),
            count_distinct("component_id").alias("pooled_components"),
        )
    )
    return (
        edges.groupBy("bank_location")
        .agg(total("txn_count"))
        .join(location_stats, "bank_location")
    )
