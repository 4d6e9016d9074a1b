"""Partition a directed graph into size-bounded regions, each containing every path from the accounts it owns.

A search from a region's own accounts never leaves the region, so a single task can run it to any depth.

Small components are packed into regions whole. A giant component is usually connected through a few hubs and splits
into small subgraphs (*cells*) once they are removed. Cells with edges into the same hub are packed together, and
their downstream cells are replicated into the region. Cells that would need far more replicated than owned edges
share one region per component. If even that is too large for a task, their accounts fall back to a join-based search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from flowsieve.operators.components import link_components
from flowsieve.operators.edges import explode_endpoints
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup, lookup_ends
from flowsieve.session import MIN_TASKS, rows_per_task, small_table_threshold
from flowsieve.sources.scratch import checkpoint, release_checkpoints

# Maximum region size as a multiple of its owned edges. This bounds total replication across all regions.
MAX_GROWTH = 32


@dataclass(frozen=True)
class RegionPartitioning:
    """A graph partitioned into regions.

    ``edges`` has one row per ``region`` and edge, with ``is_own`` marking edges whose source account the region
    owns. ``far_reaching`` lists the source accounts that no region owns, or is None if there are none.
    """

    edges: DataFrame
    far_reaching: DataFrame | None


def cut_into_regions(edges: DataFrame, hot: HotKeys) -> RegionPartitioning:
    """Partition materialized, distinct edges with a ``component_id`` into regions, preserving other columns."""
    edge_count = edges.count()
    threshold = small_table_threshold(edges.sparkSession)
    region = pmod(
        xxhash64("component_id"), lit(max(MIN_TASKS, math.ceil(edge_count / threshold)))
    )
    assigned = edges.withColumns({"region": region, "is_own": lit(True)})
    large_components = (
        edges.groupBy("component_id").count().filter(col("count") > threshold)
    )
    if edge_count <= threshold or large_components.isEmpty():
        return RegionPartitioning(assigned.drop("component_id"), far_reaching=None)
    large_components = checkpoint(large_components)
    hot_components = find_hot_keys(edges, "component_id")
    small_edges = lookup(
        assigned,
        large_components,
        "component_id",
        ("src", "dst"),
        "left_anti",
        hot_components,
    ).drop("component_id")
    large_edges = lookup(
        edges,
        large_components,
        "component_id",
        ("src", "dst"),
        "left_semi",
        hot_components,
    ).drop("component_id")
    hub_regions = partition_at_hubs(checkpoint(large_edges), hot)
    return RegionPartitioning(
        small_edges.unionByName(hub_regions.edges), hub_regions.far_reaching
    )


def partition_at_hubs(edges: DataFrame, hot: HotKeys) -> RegionPartitioning:
    """Partition materialized, distinct edges at hubs without requiring component IDs, preserving other columns."""
    cell_edges = checkpoint(_with_cells(edges, hot))
    cells = cell_edges.groupBy(col("src_cell").alias("cell")).agg(
        count("*").alias("size")
    )
    cell_links = checkpoint(
        cell_edges.filter(col("src_cell") != col("dst_cell"))
        .selectExpr("src_cell AS from_cell", "dst_cell AS cell")
        .distinct()
        .transform(lookup, cells, "cell", "from_cell", hot=hot)
    )
    members = _pool_unassigned_cells(
        _replicate_downstream_cells(
            _pack_cells(cells, cell_links), cell_links, MAX_GROWTH
        ),
        cell_links,
    )

    by_cell = cell_edges.withColumnRenamed("src_cell", "cell").drop("dst_cell")
    hot_cells = find_hot_keys(by_cell, "cell")
    assigned = members.filter("fits").select("cell", "region", "is_own")
    unassigned = members.filter("is_own AND NOT fits").select("cell")
    unassigned_edges = lookup(
        by_cell, unassigned, "cell", ("src", "dst"), "left_semi", hot_cells
    )
    return RegionPartitioning(
        edges=lookup(by_cell, assigned, "cell", ("src", "dst"), hot=hot_cells).drop(
            "cell"
        ),
        far_reaching=(
            None
            if unassigned.isEmpty()
            else unassigned_edges.selectExpr("src AS account").distinct()
        ),
    )


def _hub_degree_threshold(df: DataFrame) -> int:
    """Return the degree above which an account's neighbour pairs alone would exceed a task's capacity."""
    return math.isqrt(rows_per_task(df.sparkSession))


def _with_cells(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``src_cell`` and ``dst_cell``. Each hub forms its own cell."""
    hubs = (
        explode_endpoints(edges)
        .groupBy("account")
        .count()
        .filter(col("count") > _hub_degree_threshold(edges))
    )
    non_hub_edges = lookup_ends(
        edges.select("src", "dst"), hubs.select("account"), how="left_anti", hot=hot
    )
    cells = link_components(checkpoint(non_hub_edges)).toDF("account", "cell")
    return lookup_ends(edges, cells, how="left", hot=hot).withColumns(
        {f"{end}_cell": coalesce(f"{end}_cell", end) for end in ("src", "dst")}
    )


def _pack_cells(cells: DataFrame, cell_links: DataFrame) -> DataFrame:
    """Assign each cell to a region shared only by cells with the same lowest successor cell ID."""
    target_size = small_table_threshold(cells.sparkSession)
    min_successors = cell_links.groupBy(col("from_cell").alias("cell")).agg(
        F.min("cell").alias("first_exit")
    )
    group_key = when(col("size") > target_size, xxhash64("cell", "size")).otherwise(
        xxhash64("first_exit")
    )
    cells = checkpoint(
        cells.join(min_successors, "cell", "left").select(
            "cell", "size", group_key.alias("family")
        )
    )
    size = F.sum("size")
    num_regions = greatest(
        ceil(size / target_size),
        least(ceil(size / _hub_degree_threshold(cells)), lit(MIN_TASKS)),
    )
    return lookup(
        cells, cells.groupBy("family").agg(num_regions.alias("parts")), "family", "cell"
    ).select(
        xxhash64("family", pmod(xxhash64("cell"), "parts")).alias("region"),
        "cell",
        "size",
        lit(True).alias("is_own"),
    )


def _pool_unassigned_cells(members: DataFrame, cell_links: DataFrame) -> DataFrame:
    """Pool cells from oversized regions into one region per component, adding at most one more copy of each edge."""
    unassigned = members.filter("is_own AND NOT fits").select("cell", "size", "is_own")
    if unassigned.isEmpty() or cell_links.isEmpty():
        return members
    components = link_components(
        cell_links.selectExpr("from_cell AS src", "cell AS dst")
    ).toDF("cell", "network")
    region = xxhash64(coalesce("network", "cell"), lit("pooled")).alias("region")
    pooled = checkpoint(
        unassigned.join(components, "cell", "left").select(region, *unassigned.columns)
    )
    oversized = (
        pooled.groupBy("region")
        .agg(F.sum("size").alias("own"))
        .filter(col("own") > _max_region_edges(members))
    )
    hot_regions = find_hot_keys(pooled, "region")
    expanded = _replicate_downstream_cells(
        lookup(pooled, oversized, "region", "cell", "left_anti", hot_regions),
        cell_links,
        math.inf,
    )
    overflow_cells = lookup(
        pooled, oversized, "region", "cell", "left_semi", hot_regions
    )
    overflow_cells = overflow_cells.selectExpr("*", "false AS is_new", "false AS fits")
    return checkpoint(
        members.filter("fits").unionByName(expanded).unionByName(overflow_cells)
    )


def _max_region_edges(df: DataFrame) -> int:
    """Return the maximum number of edges per region."""
    return 2 * rows_per_task(df.sparkSession)


def _replicate_downstream_cells(
    owned_cells: DataFrame, cell_links: DataFrame, max_growth: float
) -> DataFrame:
    """Replicate downstream cells into each region until none remain or the region exceeds its size limit."""
    members = checkpoint(
        _with_fit_flag(owned_cells.withColumn("is_new", lit(True)), max_growth)
    )
    if cell_links.isEmpty():
        return members
    hot_cells = find_hot_keys(cell_links, "from_cell")
    while True:
        frontier = members.filter("is_new AND fits").selectExpr(
            "region", "cell AS from_cell"
        )
        replicas = checkpoint(
            lookup(cell_links, frontier, "from_cell", "cell", hot=hot_cells)
            .select("region", "cell", "size")
            .distinct()
            .join(members, ["region", "cell"], "left_anti")
            .selectExpr("*", "false AS is_own", "true AS is_new")
        )
        if replicas.isEmpty():
            return members
        visited = members.selectExpr(
            "region", "cell", "size", "is_own", "false AS is_new"
        )
        previous = members
        members = checkpoint(_with_fit_flag(visited.unionByName(replicas), max_growth))
        release_checkpoints(previous, replicas)


def _with_fit_flag(members: DataFrame, max_growth: float) -> DataFrame:
    """Add a ``fits`` flag indicating whether the region is within its size limit.

    A region stops growing once it exceeds the limit, which bounds the size of each window partition.
    """
    region_window = Window.partitionBy("region")
    owned_size = F.sum(when(col("is_own"), col("size"))).over(region_window)
    size_limit = least(
        lit(_max_region_edges(members)),
        max_growth * (owned_size + _hub_degree_threshold(members)),
    )
    return members.withColumn("fits", F.sum("size").over(region_window) <= size_limit)
