"""Strongly connected components (SCCs): groups of accounts in which money can flow in a cycle."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from flowsieve.functions.common import total
from flowsieve.operators.edges import (
    accounts,
    collapse_edges,
    explode_endpoints,
    reverse_edges,
    drop_self_loops,
)
from flowsieve.operators.in_task import region_cycles
from flowsieve.operators.regions import partition_at_hubs
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup, lookup_ends
from flowsieve.operators.traversal import Traversal
from flowsieve.session import map_concurrently, shuffle_partitions
from flowsieve.sources.scratch import (
    checkpoint,
    checkpoint_and_clean_up,
    release_checkpoints,
)


def find_cycle_groups(payments: DataFrame) -> DataFrame:
    """Return each account on a cycle with its SCC's id, size and count of flagged payments within the SCC."""
    edges = checkpoint(collapse_edges(payments).select("src", "dst", "flagged_count"))
    hot = find_hot_keys(edges, "src", "dst")
    sccs = strongly_connected_components(edges.select("src", "dst"), hot)
    flagged_scc_edges = (
        lookup_ends(edges.filter("flagged_count > 0"), sccs, hot=hot)
        .filter("src_group_id = dst_group_id")
        .selectExpr("src_group_id AS group_id", "flagged_count")
    )
    scc_stats = (
        sccs.unionByName(flagged_scc_edges, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(count("account").alias("group_size"), total("flagged_count"))
    )
    return lookup(sccs, scc_stats, "group_id", "account").select(
        "account", *scc_stats.columns
    )


def strongly_connected_components(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Return ``account`` and ``group_id`` (the smallest member) for all SCCs with two or more accounts.

    A region contains everything reachable from its accounts, so it fully contains every SCC it overlaps.
    """
    edges = checkpoint(_trim_sources_and_sinks(drop_self_loops(edges), hot))
    regions = partition_at_hubs(edges, hot)
    sccs = checkpoint(
        regions.edges.select("region", "src", "dst")
        .repartition(shuffle_partitions(edges.sparkSession), "region")
        .groupBy("region")
        .applyInArrow(region_cycles, "account string, group_id string")
        .distinct()
    )
    if regions.far_reaching is None:
        return sccs
    unassigned = regions.far_reaching.join(sccs, "account", "left_anti")
    for new_sccs in _find_sccs_by_joins(
        lookup_ends(edges, unassigned, how="left_semi", hot=hot), hot
    ):
        sccs = sccs.unionByName(new_sccs)
    return checkpoint(sccs)


def _trim_sources_and_sinks(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep edges between accounts that both send and receive, since only those can be on a cycle."""
    directions = (
        explode_endpoints(edges)
        .groupBy("account")
        .agg((F.min("is_sent") != F.max("is_sent")).alias("has_both"))
    )
    return lookup_ends(
        edges, directions.filter("has_both").select("account"), how="left_semi", hot=hot
    )


def _find_sccs_by_joins(edges: DataFrame, hot: HotKeys) -> list[DataFrame]:
    """Find SCCs of any size by forward and backward label propagation.

    Each account gets a random priority and is labelled with its minimum-priority ancestor and descendant. If
    the two labels match, the account is in that account's SCC. All members of an SCC share both labels, so
    edges between accounts with different labels are dropped before the next iteration draws new priorities.
    """
    spark = edges.sparkSession
    scc_dfs = []
    remaining = checkpoint(edges)
    for iteration in itertools.count():
        edges = checkpoint(_trim_sources_and_sinks(remaining, hot))
        release_checkpoints(remaining)
        if edges.isEmpty():
            break
        labels = checkpoint_and_clean_up(
            spark, partial(_propagate_min_priorities, edges, iteration)
        )
        members = labels.filter("upstream = downstream").select("account", "upstream")
        group_ids = members.groupBy("upstream").agg(
            F.min("account").alias("group_id"), count("*").alias("size")
        )
        assigned = lookup(members, group_ids.filter("size > 1"), "upstream", "account")
        scc_dfs.append(checkpoint(assigned.select("account", "group_id")))
        remaining = checkpoint(
            lookup_ends(edges, labels.filter("upstream != downstream"), hot=hot)
            .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
            .select("src", "dst")
        )
        release_checkpoints(edges, labels)
    return scc_dfs


def _propagate_min_priorities(edges: DataFrame, draw: int) -> DataFrame:
    """Return each account's minimum-priority ancestor and descendant. ``draw`` seeds the random priorities."""
    priorities = accounts(edges).withColumn(
        "value", struct(xxhash64("account", lit(draw)), "account")
    )
    upstream, downstream = map_concurrently(
        edges.sparkSession,
        lambda directed_edges: Traversal(directed_edges).spread_minimum(
            priorities, col("value")
        ),
        [edges, reverse_edges(edges)],
    )
    return upstream.selectExpr("account", "value.account AS upstream").join(
        downstream.selectExpr("account", "value.account AS downstream"), "account"
    )
