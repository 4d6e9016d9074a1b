"""Compute monthly snapshots of connected components without copying the graph for each month.

The months are bisected by link count. Links in the earlier half are merged into components, and the later half
uses those components in place of their accounts. Both halves are then bisected recursively, with one pass per
recursion level. A link is processed in roughly as many passes as its month's depth in the bisection tree, so a
month with few links adds little work regardless of how many links precede it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    left,
    length,
    lit,
    struct,
    substring,
    when,
)

from flowsieve.functions.common import is_flagged, safe_divide, total
from flowsieve.functions.times import utc_month
from flowsieve.operators.components import scoped_components
from flowsieve.operators.edges import edge_list
from flowsieve.operators.skew import lookup, lookup_ends
from flowsieve.operators.timeline import filter_timed_links
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import checkpoint, checkpoint_and_clean_up

# A link's contribution to its component: new edges, newly bidirectional edges, and flagged payments.
_DELTA_COLUMNS = ("edges", "two_way", "flagged")
_ENDPOINT_COLUMNS = ("low", "high")


def compute_monthly_growth(payments: DataFrame) -> DataFrame:
    """Return account, component and flagged component counts and the largest size at the end of each active month."""
    links = _links(_build_monthly_links(payments))
    merged = _merge(_with_earlier_networks(_drop_redundant_links(links)), "month")
    is_root = col("account") == col("component_id")
    had_flags = col("before.flagged") > 0
    has_flags = col("after.flagged") > 0
    monthly_deltas = merged.groupBy("month").agg(
        count_if(col("before.nodes") == 0).alias("accounts"),
        (count_if(is_root) - count_if(col("before.nodes") > 0)).alias("networks"),
        F.max("after.nodes").alias("largest"),
        (count_if(is_root & has_flags) - count_if(had_flags)).alias("flagged"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_window = Window.orderBy("month")
    all_months = (
        links.select("month").distinct().join(monthly_deltas, "month", "left").fillna(0)
    )
    return all_months.select(
        col("month").alias("month_start"),
        F.sum("accounts").over(cumulative_window).alias("account_count"),
        F.sum("networks").over(cumulative_window).alias("component_count"),
        F.max("largest").over(cumulative_window).alias("largest_size"),
        F.sum("flagged").over(cumulative_window).alias("flagged_components"),
    )


def compute_features_at_month_start(payments: DataFrame) -> DataFrame:
    """Return each timestamped payment's component features as of the start of its month.

    The features describe the sender's component and whether the receiver already belonged to it.
    """
    monthly_links = checkpoint(_build_monthly_links(payments))
    sender_stats = when(col("goes_up"), col("low_figures")).otherwise(
        col("high_figures")
    )
    links = _links(monthly_links)
    enriched = _with_earlier_networks(links).withColumn(
        "same_network", col("low_id") == col("high_id")
    )
    return lookup(
        monthly_links,
        enriched,
        (*_ENDPOINT_COLUMNS, "month"),
        "txn_id",
        dimension_rows=links.count(),
    ).select(
        "txn_id",
        sender_stats.nodes.alias("group_node_count"),
        sender_stats.edges.alias("group_edge_count"),
        safe_divide(sender_stats.two_way, sender_stats.edges).alias(
            "group_bidirect_ratio"
        ),
        (col("same_network") & (sender_stats.nodes > 0)).alias("already_linked"),
    )


def _build_monthly_links(payments: DataFrame) -> DataFrame:
    month = utc_month(col("event_epoch")).alias("month")
    return edge_list(filter_timed_links(payments), "txn_id", "label", month).selectExpr(
        "txn_id",
        "label",
        "month",
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "src <= dst AS goes_up",
    )


def _links(monthly_links: DataFrame) -> DataFrame:
    """Aggregate to one row per account pair and active month, with the deltas it contributes to its component."""

    def count_directions(frame_end: int) -> Column:
        window = (
            Window.partitionBy(*_ENDPOINT_COLUMNS)
            .orderBy("month")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return coalesce(bit_count(bit_or("ways").over(window)), lit(0)).cast("long")

    before = count_directions(-1)
    after = count_directions(0)
    return checkpoint(
        monthly_links.groupBy(*_ENDPOINT_COLUMNS, "month")
        .agg(
            expr("bit_or(if(goes_up, 1, 2)) AS ways"),
            count_if(is_flagged()).alias("flagged"),
        )
        .withColumns(
            {
                "edges": after - before,
                "two_way": when((after == 2) & (before < 2), after).otherwise(0),
            }
        )
        .drop("ways")
    )


def _drop_redundant_links(links: DataFrame) -> DataFrame:
    """Drop links that leave their component unchanged. Most links only repeat an edge from an earlier month."""
    return links.filter(greatest(*_DELTA_COLUMNS) > 0)


def bisect_months(
    month_counts: Sequence[tuple[date, int]], path: str = ""
) -> Iterator[tuple[date, str]]:
    """Yield each month with its path in the bisection tree: 0 for the earlier half, 1 for the later half."""
    if len(month_counts) < 2:
        yield from ((month, path) for month, _ in month_counts)
        return
    *prefix_sums, total_count = accumulate(count for _, count in month_counts)
    split_index = 1 + min(
        range(len(prefix_sums)), key=lambda i: abs(2 * prefix_sums[i] - total_count)
    )
    yield from bisect_months(month_counts[:split_index], path + "0")
    yield from bisect_months(month_counts[split_index:], path + "1")


def _with_earlier_networks(links: DataFrame) -> DataFrame:
    """Add each endpoint's component ID and statistics as of the start of the month. New accounts get zeros."""
    spark = links.sparkSession
    paths = dict(bisect_months(sorted(links.groupBy("month").count().collect())))
    zero_stats = struct(
        *(lit(0).cast("long").alias(name) for name in ("nodes", *_DELTA_COLUMNS))
    )
    rows = links.join(
        broadcast(
            create_small_dataframe(spark, paths.items(), "month date, path string")
        ),
        "month",
    )
    rows = rows.withColumns(
        {f"{end}_id": col(end) for end in _ENDPOINT_COLUMNS}
        | {f"{end}_figures": zero_stats for end in _ENDPOINT_COLUMNS}
    )
    completed = []
    for depth in range(max(map(len, paths.values()), default=0)):
        completed.append(rows.filter(length("path") == depth))
        rows = checkpoint_and_clean_up(
            spark,
            partial(
                _propagate_to_later_half, rows.filter(length("path") > depth), depth
            ),
        )
    return reduce(DataFrame.unionByName, completed, rows)


def _propagate_to_later_half(rows: DataFrame, depth: int) -> DataFrame:
    """Update the later half of each month range with the components resulting from its earlier half."""
    spans = rows.withColumn("span", left("path", lit(depth)))
    is_earlier = substring("path", depth + 1, 1) == "0"
    merged = checkpoint(
        _merge(_drop_redundant_links(spans.filter(is_earlier)), "span").drop("before")
    )
    later_half = lookup_ends(
        spans.filter(~is_earlier),
        merged,
        ("low_id", "high_id"),
        _ENDPOINT_COLUMNS,
        "left",
        also_on=["span"],
    )
    updated = later_half.withColumns(
        {
            f"{end}_id": coalesce(f"{end}_id_component_id", f"{end}_id")
            for end in _ENDPOINT_COLUMNS
        }
        | {
            f"{end}_figures": coalesce(f"{end}_id_after", f"{end}_figures")
            for end in _ENDPOINT_COLUMNS
        }
    )
    return rows.filter(is_earlier).unionByName(updated.select(rows.columns))


def _merge(rows: DataFrame, scope: str) -> DataFrame:
    """Merge the components connected by each scope's links.

    Return one row per scope and affected component, keyed by ``account``, with its new ``component_id`` and its
    statistics ``before`` and ``after`` the merge.
    """
    assignment = scoped_components(
        rows.selectExpr(scope, "low_id AS src", "high_id AS dst").distinct(), scope
    )
    deltas = (
        rows.selectExpr(
            "*",
            "stack(2, low_id, low_figures, 1, high_id, high_figures, 0) AS (account, before, once)",
        )
        .groupBy(scope, "account", "before")
        .agg(*(F.sum(col(name) * col("once")).alias(name) for name in _DELTA_COLUMNS))
    )
    deltas = checkpoint(deltas.join(assignment, [scope, "account"]))
    updated_stats = {name: col(name) + col(f"before.{name}") for name in _DELTA_COLUMNS}
    components = (
        deltas.withColumns(updated_stats | {"nodes": expr("greatest(before.nodes, 1)")})
        .groupBy(scope, "component_id")
        .agg(struct(*map(total, ("nodes", *_DELTA_COLUMNS))).alias("after"))
    )
    return lookup(
        deltas.drop(*_DELTA_COLUMNS), components, (scope, "component_id"), "account"
    )
