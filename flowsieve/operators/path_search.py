"""Compute shortest-path sums from any set of weighted source accounts, in a graph of any size.

The graph is a materialized edge table with a ``component_id`` column. Each account also represents the accounts
attached only to it: ``src_feeders`` counts those whose paths all enter the graph at ``src``, after a total of
``src_feeder_hops`` hops, and ``dst_drains`` counts those reachable only through ``dst``.

Sources with a small reachable set are searched within their region's task, and the rest with distributed joins.
Both strategies produce the same sums, so results do not depend on task size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cached_property, partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from flowsieve.functions.common import hash_fraction, total
from flowsieve.operators.in_task import compute_region_path_sums
from flowsieve.operators.regions import RegionPartitioning, cut_into_regions
from flowsieve.operators.skew import HotKeys, lookup, lookup_ends
from flowsieve.operators.traversal import Traversal, force_shuffle_join
from flowsieve.session import rows_per_task, shuffle_partitions
from flowsieve.sources.scratch import (
    checkpoint,
    checkpoint_and_clean_up,
    release_checkpoints,
)

PATH_SUM_COLUMNS = ("reach_count", "distance_sum", "path_share")

# Edges a task may traverse, per row of task capacity, before its remaining sources are redistributed.
_SEARCH_STEPS_PER_TASK_ROW = 50

# Target batch size for the join-based search, in (start, account) pairs per row of task capacity.
_PAIRS_PER_TASK_ROW = 50
_MAX_BATCH_GROWTH = 16

# Path counts whose logarithms fall in the same band of this width can be summed as plain doubles.
_LOG_BAND_WIDTH = 500

_START_COLUMNS = ("start", "feeders", "feeder_hops", "scale", "tally")


class PathSearch:
    """Reusable shortest-path search over one graph.

    If ``with_shares`` is false, the join-based search does not compute ``path_share``.
    """

    def __init__(
        self, edges: DataFrame, hot: HotKeys, with_shares: bool = True
    ) -> None:
        self.edges = edges
        self.hot = hot
        self._with_shares = with_shares

    @cached_property
    def _regions(self) -> RegionPartitioning:
        return cut_into_regions(self.edges, self.hot)

    def distances_among(self, accounts: DataFrame) -> PathSearch:
        """Return a distance-only search on the subgraph induced by ``accounts``, reusing the regions if all fit."""

        def filter_edges(edges: DataFrame) -> DataFrame:
            return checkpoint(
                lookup_ends(edges, accounts, how="left_semi", hot=self.hot)
            )

        if self._regions.far_reaching is not None:
            return PathSearch(filter_edges(self.edges), self.hot, with_shares=False)
        regions = RegionPartitioning(
            filter_edges(self._regions.edges), far_reaching=None
        )
        subgraph_search = PathSearch(
            regions.edges.filter("is_own"), self.hot, with_shares=False
        )
        subgraph_search._regions = regions
        return subgraph_search

    def from_all(self) -> DataFrame:
        return self.from_chosen(lit(1), lit(0))

    def from_chosen(self, scale: Column, tally: Column) -> DataFrame:
        """Return partial path sums by account and ``tally``, to be combined with ``aggregate_path_sums``.

        Both arguments are integer expressions over an edge's ``src`` columns. ``scale`` is the source's weight
        (0 excludes it), and ``tally`` is a small, zero-based bucket index. ``onward`` is the number of accounts
        reachable from a source.
        """
        source_cols = {"scale": scale, "tally": tally}
        region_sums = _search_regions(self._regions.edges.withColumns(source_cols))
        if self._regions.far_reaching is None:
            return region_sums
        starts = (
            self.edges.withColumns(source_cols)
            .filter("scale > 0")
            .selectExpr(
                "src AS account",
                "src_feeders AS feeders",
                "src_feeder_hops AS feeder_hops",
                *source_cols,
            )
            .distinct()
            .join(self._regions.far_reaching, "account", "left_semi")
        )
        return region_sums.unionByName(
            search_by_joins(self.edges, starts, self._with_shares)
        )


def aggregate_path_sums(partial_sums: DataFrame, *by: str) -> DataFrame:
    # Decimal addition is order-independent, so reruns produce bit-identical results and therefore the same models.
    share = expr(
        "coalesce(double(round(sum(CAST(path_share AS DECIMAL(38, 14))), 12)), 0) AS path_share"
    )
    return partial_sums.groupBy(*by).agg(
        total("reach_count"), total("distance_sum"), share, total("onward")
    )


def _search_regions(region_edges: DataFrame) -> DataFrame:
    """Search each region in one task, then spread any sources beyond its step budget across additional tasks."""
    edges = region_edges.withColumn(
        "start_lot", when(expr("is_own AND scale > 0"), hash_fraction("src", "search"))
    )
    max_steps = _SEARCH_STEPS_PER_TASK_ROW * rows_per_task(edges.sparkSession)
    first_pass = checkpoint(_search_in_tasks(edges, ["region"], max_steps))
    sums = first_pass.drop("region", "searched_to")
    unfinished = first_pass.filter(col("searched_to") < 1).select(
        "region", "searched_to"
    )
    if unfinished.isEmpty():
        return sums
    extra_tasks = unfinished.distinct().selectExpr(
        "*", "explode(sequence(1, floor(1 / searched_to))) AS helper"
    )
    assigned_hash = expr("if(floor(start_lot / searched_to) = helper, start_lot, NULL)")
    replicated = lookup(edges, extra_tasks, "region", ("src", "dst")).withColumn(
        "start_lot", assigned_hash
    )
    return sums.unionByName(
        _search_in_tasks(replicated, ["region", "helper"], math.inf).select(
            sums.columns
        )
    )


def _search_in_tasks(edges: DataFrame, task: list[str], max_steps: float) -> DataFrame:
    def search_region(region: pa.Table) -> pa.Table:
        return compute_region_path_sums(region, max_steps)

    sums_schema = "account string, tally long, reach_count long, distance_sum long, path_share double, onward long"
    # Explicit partition IDs spread the groups evenly and stop Spark from coalescing small but expensive partitions.
    num_partitions = shuffle_partitions(edges.sparkSession)
    partition_id = pmod(
        sum(col(name) % num_partitions for name in task), lit(num_partitions)
    ).cast("int")
    return (
        edges.select(
            *task,
            "src",
            "dst",
            "src_feeders",
            "src_feeder_hops",
            "dst_drains",
            "scale",
            "tally",
            "start_lot",
        )
        .withColumn("place", partition_id)
        .repartitionById(num_partitions, "place")
        .groupBy("place", *task)
        .applyInArrow(search_region, f"{sums_schema}, region long, searched_to double")
    )


class _BfsLevel(NamedTuple):
    """The (start, account) pairs at one BFS depth, with their shortest-path counts in log space."""

    pairs: DataFrame
    size: int


def search_by_joins(
    edges: DataFrame, starts: DataFrame, with_shares: bool
) -> DataFrame:
    """Run a join-based BFS in batches, releasing each batch's checkpoints before starting the next.

    The first batch is sized as if every source reaches the whole graph. Each later one is sized from the previous one.
    """
    spark = edges.sparkSession
    graph = Traversal(edges.select("src", "dst", "dst_drains"))
    starts = checkpoint(starts.withColumn("lot", hash_fraction("account", "batch")))
    pair_budget = _PAIRS_PER_TASK_ROW * rows_per_task(spark) * shuffle_partitions(spark)
    offset = 0.0
    fraction = pair_budget / max(1, starts.count() * edges.count())
    zeros = (
        "0L AS reach_count",
        "0L AS distance_sum",
        "0D AS path_share",
        "0L AS onward",
    )
    sums = starts.selectExpr("account", "tally", *zeros)
    while offset < 1:
        levels = _walk_out(
            graph,
            starts.filter((col("lot") >= offset) & (col("lot") < offset + fraction)),
        )
        previous = sums
        sums = checkpoint_and_clean_up(
            spark, partial(_accumulate_batch, sums, graph, levels, with_shares)
        )
        release_checkpoints(previous, *(level.pairs for level in levels))
        pair_count = sum(level.size for level in levels)
        offset = offset + fraction
        fraction = fraction * min(_MAX_BATCH_GROWTH, pair_budget / max(1, pair_count))
    return sums


def _accumulate_batch(
    sums: DataFrame, graph: Traversal, levels: list[_BfsLevel], with_shares: bool
) -> DataFrame:
    parts = [
        sums,
        *_compute_distance_sums(levels),
        *(_backpropagate_dependencies(graph, levels) if with_shares else []),
    ]
    return aggregate_path_sums(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts),
        "account",
        "tally",
    )


def logsumexp_paths(
    paths: DataFrame, keys: Iterable[str], passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Compute the log-sum-exp of ``log_paths`` for each key, without overflowing on large path counts."""
    band = floor(col("log_paths") / _LOG_BAND_WIDTH) * _LOG_BAND_WIDTH
    per_band = paths.groupBy(*keys, *passthrough_cols, band.alias("band")).agg(
        (log(F.sum(exp(col("log_paths") - band))) + F.max(band)).alias("log_paths")
    )
    log_sum = aggregate(
        collect_list("log_paths"),
        lit(-math.inf),
        lambda acc, x: greatest(acc, x) + log1p(exp(-F.abs(acc - x))),
    )
    return per_band.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in passthrough_cols),
        log_sum.alias("log_paths"),
    )


def _walk_out(graph: Traversal, starts: DataFrame) -> list[_BfsLevel]:
    """Run a breadth-first search from all sources at once and return its levels."""
    visited = starts.withColumn("start", col("account")).selectExpr(
        *_START_COLUMNS, "account", "0D AS log_paths"
    )
    levels = [_BfsLevel(visited, visited.count())]
    keys = ["start", "account"]
    while True:
        reached = logsumexp_paths(graph.step(*levels[-1]), keys, _START_COLUMNS[1:])
        frontier = checkpoint(
            reached.join(force_shuffle_join(visited), keys, "left_anti")
        )
        frontier_size = frontier.count()
        if not frontier_size:
            release_checkpoints(frontier)
            return levels
        levels.append(_BfsLevel(frontier, frontier_size))
        visited = visited.unionByName(frontier)


def _compute_distance_sums(levels: list[_BfsLevel]) -> list[DataFrame]:
    """Return each BFS level's contributions to the reach counts and distance sums.

    A source's ``feeders`` reach the same accounts as the source, with their own hops added to the distance.
    """
    return [
        level.pairs.selectExpr(
            "account",
            "tally",
            "scale * (1 + feeders) AS reach_count",
            f"scale * ((1 + feeders) * {hops} + feeder_hops) AS distance_sum",
        )
        for hops, level in enumerate(levels[1:], start=1)
    ]


def _backpropagate_dependencies(
    graph: Traversal, levels: list[_BfsLevel]
) -> list[DataFrame]:
    """Propagate each pair's dependency (``beyond``) back to the source, in proportion to shortest-path counts."""
    shares = []
    next_level = levels[-1].pairs.withColumn("beyond", lit(0.0))
    for hops, level in reversed(list(enumerate(levels[:-1]))):
        successors = next_level.selectExpr(
            "start", "account", "log_paths AS log_all", "beyond"
        )
        dependencies = checkpoint(
            graph.step(*level)
            .join(force_shuffle_join(successors), ["start", "account"])
            .groupBy(*_START_COLUMNS, col("src").alias("account"))
            .agg(
                expr(
                    "sum(exp(log_paths - log_all) * (1 + dst_drains + beyond)) AS beyond"
                )
            )
        )
        # The source is an intermediate vertex only on paths that start at its feeders.
        source_count, onward = (
            ("(1 + feeders)", "0L") if hops else ("feeders", "bigint(round(beyond))")
        )
        share = f"scale * {source_count} * beyond AS path_share"
        shares.append(
            dependencies.selectExpr("account", "tally", share, f"{onward} AS onward")
        )
        dependency_lookup = force_shuffle_join(
            dependencies.select("start", "account", "beyond")
        )
        next_level = level.pairs.join(
            dependency_lookup, ["start", "account"], "left"
        ).fillna(0.0, ["beyond"])
    return shares
