"""Connected component queries: account membership, sizes and flagged payment statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.common import is_flagged
from flowsieve.jobs import updates
from flowsieve.jobs.triage import export_flagged_graph, export_subgraph, triage_exports
from flowsieve.operators import changes, components, edges, triage
from flowsieve.plans import inputs
from flowsieve.sources.scratch import checkpoint, scratch_folder


def _select_component_flags(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    payments = inputs.payments(spark, data_dir)
    return triage.summarize_component_flags(
        payments, components.connected_components(payments)
    ).select("component_id", *columns)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a weakly connected component, ignoring payment direction."""
    return components.connected_components(inputs.payments(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's sequence number, node count and position when sorted by size."""
    sizes = components.component_sizes(connected_components(spark, data_dir))
    ranked = triage.rank_by_size(triage.number_components(sizes))
    return ranked.select("component_id", "component_no", "node_count", "size_position")


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each component's accounts in pages of 1,000."""
    return triage.paginate_members(connected_components(spark, data_dir))


def component_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts, sources (send only) and sinks (receive only) in each component."""
    payments = inputs.payments(spark, data_dir)
    return triage.count_component_roles(
        payments, components.connected_components(payments)
    )


def top_component_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the n largest components, including ties, with their flagged payment counts."""
    top_components = triage.top_components(
        checkpoint(
            _select_component_flags(spark, data_dir, "node_count", "flagged_count")
        ),
        n,
    )
    has_flagged = "flagged_count > 0 AS has_flagged"
    return top_components.selectExpr(
        "component_id", "size_rank", "node_count", "flagged_count", has_flagged
    )


def triage_summary(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Summarize component and flagged payment counts, overall and for the n largest components."""
    return triage.compute_summary_stats(
        checkpoint(
            _select_component_flags(spark, data_dir, "node_count", "flagged_count")
        ),
        n,
    )


def components_by_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the components that contain flagged payments by flagged payment count."""
    numbered = triage.number_components(
        _select_component_flags(spark, data_dir, "flagged_count", "first_txn_id")
    )
    return triage.rank_by_flagged(
        numbered.select("component_id", "component_no", "flagged_count", "first_txn_id")
    )


def flagged_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last flagged payment timestamps for each component."""
    time_range_columns = ("first_flagged", "last_flagged", "timed_count")
    flag_stats = _select_component_flags(
        spark, data_dir, *time_range_columns, "flagged_count"
    )
    return flag_stats.selectExpr(
        "component_id",
        *time_range_columns,
        "flagged_count - timed_count AS untimed_count",
    )


def tag_payment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked payment as an edge tagged with its component ID."""
    payments = inputs.payments(spark, data_dir)
    payment_edges = edges.edge_list(
        payments, "txn_id", is_flagged().alias("is_flagged")
    )
    tagged = components.tag_components(
        payment_edges, components.connected_components(payments), spread_by="txn_id"
    )
    return tagged.select("txn_id", "src", "dst", "component_id", "is_flagged")


def collapse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per ordered account pair, classified by its last payment, and whether that masks an earlier flag."""
    return edges.classify_edges(
        edges.collapse_edges(inputs.payments(spark, data_dir))
    ).drop("last_txn_id")


def component_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts, payments, flagged edges and clean edges in each component."""
    collapsed = checkpoint(edges.collapse_edges(inputs.payments(spark, data_dir)))
    return triage.compute_subgraph_stats(
        collapsed, components.link_components(collapsed)
    )


def flagged_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged edges of each component."""
    return export_flagged_graph(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    ).edges


def component_triage(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Report roles, flagged counts and flagged time ranges for the n largest components in the CSV exports, including ties."""
    return triage_exports(
        spark, inputs.path(data_dir, "export_lines"), scratch_folder(spark), n, "lines"
    ).select(
        "component_id",
        "component_no",
        "node_count",
        "source_count",
        "sink_count",
        "flagged_count",
        "edge_count",
        "flagged_edges",
        "clean_edges",
        "first_flagged",
        "last_flagged",
    )


def component_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes and edges of the component with the most flagged payments, and of its flagged subgraph."""
    subgraphs = export_subgraph(
        spark, inputs.path(data_dir, "payments"), scratch_folder(spark)
    )
    attribute_columns = ("is_flagged", "component_id", "component_no")
    element_dfs = (
        subgraph.edges.selectExpr(
            f"'{name}' AS picture", "'edge' AS kind", "src", "dst", *attribute_columns
        ).union(
            subgraph.nodes.selectExpr(
                f"'{name}'",
                "'node'",
                "account AS src",
                "account AS dst",
                *attribute_columns,
            )
        )
        for name, subgraph in subgraphs.items()
    )
    return reduce(DataFrame.union, element_dfs)


def merge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored component assignment and return each account's old and new component ID."""
    store_dir = scratch_folder(spark)
    old_assignment = updates.store_components(
        spark, inputs.path(data_dir, "payments"), store_dir
    )
    new_assignment = updates.update_components(
        spark, inputs.path(data_dir, "payment_feed"), store_dir
    )
    return old_assignment.withColumnRenamed("component_id", "old_component_id").join(
        new_assignment, "account", "right"
    )


def component_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component merges caused by the feed, with the number of original components that had flagged payments."""
    payments = inputs.payments(spark, data_dir)
    assignment = components.connected_components(payments)
    reassigned = checkpoint(
        components.reassigned_accounts(assignment, inputs.load_feed(spark, data_dir))
    )
    return changes.build_merge_log(
        reassigned, triage.summarize_component_flags(payments, assignment)
    )
