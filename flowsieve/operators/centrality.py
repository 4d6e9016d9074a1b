"""Closeness and betweenness centrality over directed shortest paths, for components of any size.

Both are derived from three *path sums* per account:

* ``reach_count``: the number of other accounts that have a path to it;
* ``distance_sum``: the total shortest-path distance from those accounts, in hops;
* ``path_share``: the fraction of shortest paths through it, summed over all ordered pairs of other accounts.

The sums are additive over source accounts. A *leaf* has a single counterparty, its anchor, and is pruned from the
search: it is counted at the anchor as a *feeder* if it sends payments and as a *drain* if it receives them. The remaining
accounts are either all used as sources, with the ``lobes`` of hubs split off, or sampled (see ``path_estimates``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, when

from flowsieve.functions.common import safe_divide
from flowsieve.operators.components import (
    link_components,
    with_component_columns,
    with_node_count,
)
from flowsieve.operators.edges import collapse_edges, explode_endpoints, drop_self_loops
from flowsieve.operators.lobes import search_around_hubs
from flowsieve.operators.path_estimates import ErrorTolerance, estimate_path_sums
from flowsieve.operators.path_search import (
    PATH_SUM_COLUMNS,
    PathSearch,
    aggregate_path_sums,
)
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import checkpoint

# Minimum in- and out-degree, excluding leaves, at which an account connects enough pairs to justify finding its lobes.
TWO_WAY_HUB_DEGREE = 200

# Relative tolerance for ties, since betweenness is a floating-point sum.
_TIE_TOLERANCE = 1e-9

_LEAF_COUNTS = ("feeders", "drains", "two_way_leaves")


@dataclass(frozen=True)
class CentralityMethod:
    """Which path sums to compute, and the ``accuracy`` to estimate them to (``None`` for exact results)."""

    with_distances: bool = True
    with_shares: bool = True
    accuracy: ErrorTolerance | None = None


EXACT = CentralityMethod()
EXACT_CLOSENESS = CentralityMethod(with_shares=False)
ESTIMATED_CLOSENESS = CentralityMethod(with_shares=False, accuracy=ErrorTolerance())
ESTIMATED_BETWEENNESS = CentralityMethod(
    with_distances=False, accuracy=ErrorTolerance()
)

# As a model feature, betweenness needs an error bound relative to its own value, which a fixed-size sample can meet.
ESTIMATED = CentralityMethod(
    accuracy=ErrorTolerance(starts=2048, absolute=0.005, of_own=0.25, of_largest=0.0)
)


@dataclass(frozen=True)
class AccountGraph:
    """Edges without self-loops, plus the component assignment, leaf roles and hot keys that path searches need."""

    edges: DataFrame
    assignment: DataFrame
    roles: DataFrame
    hot: HotKeys

    @classmethod
    def of(
        cls, edges: DataFrame, known_assignment: DataFrame | None = None
    ) -> AccountGraph:
        """Build the graph from materialized, distinct edges, reusing ``known_assignment`` if given."""
        links = drop_self_loops(edges).select("src", "dst")
        assignment, roles, hot = run_concurrently(
            edges.sparkSession,
            lambda: (
                link_components(edges) if known_assignment is None else known_assignment
            ),
            lambda: _leaf_roles(links),
            lambda: find_hot_keys(links, "src", "dst"),
        )
        return cls(links, assignment, roles, hot)


def account_centrality(edges: DataFrame, method: CentralityMethod = EXACT) -> DataFrame:
    """Return the component, component size and centrality of each account in a materialized edge table."""
    return _centrality(AccountGraph.of(edges), method)


def _centrality(graph: AccountGraph, method: CentralityMethod) -> DataFrame:
    return with_centrality(
        with_node_count(graph.assignment), path_sums(graph, method), col("node_count")
    )


def key_accounts(payments: DataFrame) -> DataFrame:
    """Return the highest-betweenness accounts in each component with laundering, and their flagged payment counts."""
    edges = checkpoint(collapse_edges(payments).select("src", "dst", "flagged_count"))
    # A self-payment counts once for its account.
    flagged_counts = (
        explode_endpoints(edges.filter("flagged_count > 0"), "flagged_count")
        .filter("is_sent OR account != counterparty")
        .groupBy("account")
        .agg(F.sum("flagged_count").alias("flagged_rows"))
    )
    assignment = link_components(edges)
    flagged_components = (
        assignment.join(flagged_counts, "account", "left_semi")
        .select("component_id")
        .distinct()
    )
    assignment = checkpoint(with_component_columns(assignment, flagged_components))
    edges = checkpoint(
        lookup(
            edges, assignment.selectExpr("account AS src"), "src", "dst", "left_semi"
        )
    )
    members = _centrality(AccountGraph.of(edges, assignment), EXACT).select(
        "account", "component_id", "betweenness"
    )
    members = checkpoint(
        members.join(flagged_counts, "account", "left").fillna(0, ["flagged_rows"])
    )
    max_betweenness = members.groupBy("component_id").agg(
        F.max("betweenness").alias("peak")
    )
    return (
        with_component_columns(members.filter("betweenness > 0"), max_betweenness)
        .filter(col("betweenness") >= col("peak") * (1 - _TIE_TOLERANCE))
        .select(*members.columns)
    )


def with_centrality(
    members: DataFrame, sums: DataFrame, node_count: Column
) -> DataFrame:
    """Join the path sums onto the accounts and derive the centrality columns."""
    return scaled_centrality(
        members.join(sums, "account", "left").fillna(0, list(PATH_SUM_COLUMNS)),
        node_count,
    )


def scaled_centrality(sums: DataFrame, node_count: Column) -> DataFrame:
    """Add ``closeness`` and ``betweenness`` to the path sums, normalized to [0, 1] within each component.

    Closeness uses the Wasserman and Faust (1994) formula, which handles unreachable accounts.
    """
    reach = col("reach_count").cast("double")
    num_others = (node_count - 1).cast("double")
    return sums.withColumns(
        {
            "closeness": least(
                safe_divide(reach * reach, col("distance_sum") * num_others), lit(1.0)
            ),
            "betweenness": least(
                safe_divide(col("path_share"), num_others * (num_others - 1)), lit(1.0)
            ),
        }
    )


def path_sums(graph: AccountGraph, method: CentralityMethod = EXACT) -> DataFrame:
    """Compute the path sums of every account that has a counterparty."""
    roles, hot = graph.roles, graph.hot
    non_leaves = roles.filter("anchor IS NULL")
    members = non_leaves.join(graph.assignment, "account").select(
        "account", "component_id", *_LEAF_COUNTS
    )
    senders = members.selectExpr(
        "account AS src",
        "component_id",
        "feeders AS src_feeders",
        "feeders AS src_feeder_hops",
    )
    core_edges = lookup(graph.edges, senders, "src", "dst", hot=hot)
    core_edges = lookup(
        core_edges,
        non_leaves.selectExpr("account AS dst", "drains AS dst_drains"),
        "dst",
        "src",
        hot=hot,
    )
    if method.accuracy:
        core_sums = estimate_path_sums(
            core_edges,
            members,
            hot,
            method.accuracy,
            method.with_distances,
            method.with_shares,
        )
        return _restore_leaves(
            roles, aggregate_path_sums(core_sums, "account"), hot, to_drains="feeders"
        )
    hubs = non_leaves.filter(
        expr("least(payers - feeders, payees - drains)") >= TWO_WAY_HUB_DEGREE
    ).select("account")
    checkpointed_edges, has_no_hubs = run_concurrently(
        roles.sparkSession, lambda: checkpoint(core_edges), hubs.isEmpty
    )
    if has_no_hubs:
        core_sums = PathSearch(checkpointed_edges, hot, method.with_shares).from_all()
    else:
        core_sums = search_around_hubs(
            checkpointed_edges, hubs, hot, method.with_shares
        )
    return _restore_leaves(
        roles,
        aggregate_path_sums(core_sums, "account"),
        hot,
        to_drains="reach_count + feeders",
    )


def _leaf_roles(edges: DataFrame) -> DataFrame:
    """Return each account's anchor (if it is a leaf), payer and payee counts, and counts of attached leaves."""
    roles = (
        explode_endpoints(edges)
        .groupBy("account")
        .agg(
            when(
                F.min("counterparty") == F.max("counterparty"), F.min("counterparty")
            ).alias("anchor"),
            F.max("is_sent").cast("int").alias("pays"),
            (~F.min("is_sent")).cast("int").alias("is_paid"),
            count_if("is_sent").alias("payees"),
            count_if(~col("is_sent")).alias("payers"),
        )
    )
    roles = checkpoint(roles)
    leaf_counts = (
        roles.filter("anchor IS NOT NULL")
        .groupBy(col("anchor").alias("account"))
        .agg(
            F.sum("pays").alias("feeders"),
            F.sum("is_paid").alias("drains"),
            F.sum(col("pays") * col("is_paid")).alias("two_way_leaves"),
        )
    )
    return checkpoint(
        roles.join(leaf_counts, "account", "left").fillna(0, leaf_counts.columns[1:])
    )


def _restore_leaves(
    roles: DataFrame, core_sums: DataFrame, hot: HotKeys, to_drains: str
) -> DataFrame:
    """Add the paths that start or end at each account's adjacent leaves, and derive the leaves' own sums.

    ``to_drains`` is a SQL expression counting the accounts whose paths to the drains are not yet in ``path_share``.
    """
    # Any account that reaches an anchor passes through it to each of its drains. Exclude paths from a leaf to itself.
    sums = checkpoint(
        roles.join(core_sums, "account", "left")
        .fillna(0, list(PATH_SUM_COLUMNS))
        .selectExpr(
            "account",
            "anchor",
            "pays",
            "is_paid",
            "reach_count + feeders AS reach_count",
            "distance_sum + feeders AS distance_sum",
            f"path_share + (double({to_drains}) * drains - two_way_leaves) AS path_share",
        )
    )
    # A receiving leaf is reachable from its anchor and, with one extra hop, from every other account that reaches it.
    leaves = sums.filter("anchor IS NOT NULL").select(
        "account", "anchor", "pays", "is_paid"
    )
    anchor_sums = sums.selectExpr(
        "account AS anchor", "reach_count AS reach", "distance_sum AS distance"
    )
    leaf_sums = lookup(leaves, anchor_sums, "anchor", "account", hot=hot).selectExpr(
        "account",
        "is_paid * (reach + 1 - pays) AS reach_count",
        "is_paid * (distance + reach + 1 - 2 * pays) AS distance_sum",
        "0D AS path_share",
    )
    return (
        sums.filter("anchor IS NULL")
        .select("account", *PATH_SUM_COLUMNS)
        .unionByName(leaf_sums)
    )
