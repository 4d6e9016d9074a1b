"""Compute exact path sums around hubs with both fan-in and fan-out, without enumerating the pairs they connect.

A *lobe* is a subgraph attached to a single hub (an articulation point), so every path into or out of it passes
through that hub. Each lobe is searched separately, with its own copy of the hub as a proxy for the rest of the
graph. In the remaining graph, the *trunk*, the hub is a proxy for all its lobes (Sariyüce et al., 2013).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    substr,
    when,
)

from flowsieve.functions.common import total
from flowsieve.operators.components import link_components
from flowsieve.operators.edges import explode_endpoints
from flowsieve.operators.path_search import PathSearch, aggregate_path_sums
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup, lookup_ends
from flowsieve.sources.scratch import checkpoint

# Within the lobes, these prefixes distinguish a real account from the hub copy that reuses its ID.
_ACCOUNT, _COPY = "a", "c"

# Maps each proxy weight column on an edge to its endpoint and the path sum column that is added to it.
_WEIGHT_COLUMN_SOURCES = {
    "src_feeders": ("src", "reach_count"),
    "src_feeder_hops": ("src", "distance_sum"),
    "dst_drains": ("dst", "onward"),
}
_SUM_COLUMNS = [name for _, name in _WEIGHT_COLUMN_SOURCES.values()]


def search_around_hubs(
    edges: DataFrame, hubs: DataFrame, hot: HotKeys, with_shares: bool
) -> DataFrame:
    """Compute the same path sums as ``PathSearch.from_all``, searching the lobes of ``hubs`` separately."""
    lobes = checkpoint(_find_lobes(edges, hubs, hot))
    if lobes.isEmpty():
        return PathSearch(edges, hot, with_shares).from_all()
    edges_with_lobes = checkpoint(lookup_ends(edges, lobes, how="left", hot=hot))
    is_trunk = expr("src_lobe IS NULL AND dst_lobe IS NULL")
    lobe_edges = checkpoint(
        _isolate_lobes(edges_with_lobes.filter(~is_trunk)).select(edges.columns)
    )
    lobe_hot_keys = find_hot_keys(lobe_edges, "src", "dst")

    # Compute each lobe's path sums to and from its hub, then the totals across all lobes and the trunk.
    hub_copies = lobes.filter("account = lobe").select(
        concat(lit(_COPY), "lobe").alias("account"), "hub"
    )
    isolated_sums = PathSearch(lobe_edges, lobe_hot_keys, with_shares).from_all()
    per_lobe = checkpoint(
        aggregate_path_sums(isolated_sums, "account").join(hub_copies, "account")
    )
    per_hub = per_lobe.groupBy(col("hub").alias("account")).agg(
        *map(total, _SUM_COLUMNS)
    )
    trunk_edges = _add_proxy_weights(
        edges_with_lobes.filter(is_trunk).select(edges.columns), per_hub, hot
    )
    trunk_sums = checkpoint(PathSearch(trunk_edges, hot, with_shares).from_all())
    hub_totals = (
        per_hub.unionByName(trunk_sums.select(per_hub.columns))
        .groupBy(col("account").alias("hub"))
        .agg(struct(*map(total, _SUM_COLUMNS)).alias("overall"))
    )
    external_sums = lookup(per_lobe, hub_totals, "hub", "account").selectExpr(
        "account", *(f"overall.{name} - {name} AS {name}" for name in _SUM_COLUMNS)
    )
    lobe_sums = PathSearch(
        _add_proxy_weights(lobe_edges, external_sums, lobe_hot_keys),
        lobe_hot_keys,
        with_shares,
    ).from_all()
    sums_with_hubs = aggregate_path_sums(lobe_sums, "account", "tally").join(
        hub_copies, "account", "left"
    )
    original_account = coalesce("hub", substr("account", lit(2)))
    return trunk_sums.unionByName(
        sums_with_hubs.withColumn("account", original_account).drop("hub")
    )


def _find_lobes(edges: DataFrame, hubs: DataFrame, hot: HotKeys) -> DataFrame:
    """Map each lobe ``account`` to its ``lobe`` and ``hub``. Lobes with over half a hub's edges stay in the trunk."""
    hub_flags = hubs.selectExpr("account", "true AS is_hub")
    tagged_edges = checkpoint(
        lookup_ends(edges.select("src", "dst"), hub_flags, how="left", hot=hot)
    )
    # Replace each edge to or from a hub with a self-loop so that its non-hub endpoint is not dropped.
    non_hub_edges = tagged_edges.filter(
        "src_is_hub IS NULL OR dst_is_hub IS NULL"
    ).selectExpr(
        "if(src_is_hub, dst, src) AS src",
        "if(dst_is_hub, src, dst) AS dst",
        "CASE WHEN src_is_hub THEN src WHEN dst_is_hub THEN dst END AS hub",
    )
    components = link_components(
        checkpoint(non_hub_edges.select("src", "dst").distinct())
    ).toDF("account", "lobe")
    hub_neighbours = (
        non_hub_edges.filter("hub IS NOT NULL")
        .groupBy(col("src").alias("account"))
        .agg(
            F.min("hub").alias("hub"),
            F.max("hub").alias("last_hub"),
            count("*").alias("spokes"),
        )
    )
    candidate_lobes = checkpoint(
        hub_neighbours.join(components, "account")
        .groupBy("lobe")
        .agg(
            F.min("hub").alias("hub"),
            F.max("last_hub").alias("last_hub"),
            total("spokes"),
        )
        .filter("hub = last_hub")
    )
    degrees = (
        explode_endpoints(tagged_edges.filter("src_is_hub OR dst_is_hub"))
        .groupBy(col("account").alias("hub"))
        .count()
    )
    selected_lobes = (
        lookup(candidate_lobes, degrees, "hub", "lobe")
        .filter("2 * spokes <= count")
        .select("lobe", "hub")
    )
    return lookup(components, selected_lobes, "lobe", "account")


def _isolate_lobes(lobe_edges: DataFrame) -> DataFrame:
    """Relabel endpoints so that each lobe becomes a separate component."""
    lobe = coalesce("src_lobe", "dst_lobe")

    def relabel(endpoint: str) -> Column:
        hub_copy_id = when(col(f"{endpoint}_lobe").isNull(), concat(lit(_COPY), lobe))
        return hub_copy_id.otherwise(concat(lit(_ACCOUNT), endpoint))

    return lobe_edges.withColumns(
        {"src": relabel("src"), "dst": relabel("dst"), "component_id": lobe}
    )


def _add_proxy_weights(
    edges: DataFrame, external_sums: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add weights so that proxy accounts also represent their upstream and downstream accounts outside ``edges``."""
    joined = lookup_ends(edges, external_sums, how="left", hot=hot)
    weights = {
        name: expr(f"{name} + coalesce({endpoint}_{sum_col}, 0)")
        for name, (endpoint, sum_col) in _WEIGHT_COLUMN_SOURCES.items()
    }
    return checkpoint(joined.withColumns(weights).select(edges.columns))
