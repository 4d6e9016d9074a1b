"""Finding the networks that deserve attention, and exporting them for a closer look."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from flowsieve.arguments import require_at_least
from flowsieve.jobs.ingest import ingest_csv
from flowsieve.operators import triage
from flowsieve.operators.components import link_components, tag_components
from flowsieve.operators.edges import (
    accounts,
    classify_edges,
    collapse_edges,
    flagged_edges,
)
from flowsieve.session import map_concurrently, run_concurrently
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.store import publish
from flowsieve.sources.tables import read_transactions


class SubgraphExport(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


def triage_exports(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = 5,
    source_format: str = "csv",
) -> DataFrame:
    """Groups the accounts of CSV exports into networks and reports the n largest, ties included.

    Publishes what ingest does, and ``components``, ``top_components`` (which it returns),
    ``flagged_components`` and the one-row ``summary``.
    """
    require_at_least(1, n=n)
    payments = ingest_csv(spark, source, output, source_format).payments
    edges = checkpoint(collapse_edges(payments))
    assignment = link_components(edges)
    profiles = (
        triage.number_components(triage.count_component_roles(payments, assignment))
        .join(
            triage.summarize_component_flags(payments, assignment).drop("node_count"),
            "component_id",
        )
        .join(
            triage.compute_subgraph_stats(edges, assignment).drop("node_count"),
            "component_id",
        )
    )
    components = publish(profiles, output, "components")
    top, _, _ = run_concurrently(
        spark,
        lambda: publish(triage.top_components(components, n), output, "top_components"),
        lambda: publish(
            triage.rank_by_flagged(components).orderBy("flagged_position"),
            output,
            "flagged_components",
        ),
        lambda: publish(triage.compute_summary_stats(components, n), output, "summary"),
    )
    return top


def export_subgraph(
    spark: SparkSession,
    source: str,
    output: str,
    component_no: int | None = None,
    policy: str = "last",
) -> dict[str, SubgraphExport]:
    """Exports one network as node and edge tables, whole and reduced to its laundering.

    Without a number it takes the network with the most flagged payments; an unknown number gives empty
    tables. Publishes ``summary`` with the network's counts and flagged times, and ``full_nodes``,
    ``full_edges``, ``flagged_nodes`` and ``flagged_edges``.
    """
    if component_no is not None:
        require_at_least(1, component_no=component_no)
    payments = read_transactions(spark, source)
    edges = checkpoint(collapse_edges(payments))
    assignment = link_components(edges)
    candidates = triage.number_components(
        triage.summarize_component_flags(payments, assignment)
    )
    if component_no is not None:
        candidates = candidates.filter(col("component_no") == component_no)
    chosen = checkpoint(
        candidates.orderBy(desc("flagged_count"), "component_id").limit(1)
    )

    members = assignment.join(
        broadcast(chosen.select("component_id", "component_no")), "component_id"
    )
    own_edges = checkpoint(classify_edges(tag_components(edges, members), policy))
    pictures = {"full": own_edges, "flagged": flagged_edges(own_edges)}

    def draw(name: str) -> SubgraphExport:
        nodes, links = triage.build_visualization_tables(
            pictures[name], "component_id", "component_no"
        )
        return SubgraphExport(
            publish(nodes, output, f"{name}_nodes"),
            publish(links, output, f"{name}_edges"),
        )

    summary = chosen.drop("node_count").join(
        triage.compute_subgraph_stats(own_edges, members, policy), "component_id"
    )
    drawn, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, draw, pictures),
        lambda: publish(summary, output, "summary"),
    )
    return dict(zip(pictures, drawn))


def export_flagged_graph(
    spark: SparkSession, source: str, output: str, policy: str = "last"
) -> SubgraphExport:
    """Exports the laundering-only graph of every network.

    Publishes ``flagged_edges`` and the ``flagged_accounts`` that they touch, both with their network.
    """
    edges = checkpoint(collapse_edges(read_transactions(spark, source)))
    tagged = tag_components(
        flagged_edges(classify_edges(edges, policy)), link_components(edges)
    )
    columns = ("src", "dst", "component_id", "last_txn_id", "flagged_count")
    stored = publish(tagged.select(*columns), output, "flagged_edges")
    return SubgraphExport(
        publish(accounts(stored, "component_id"), output, "flagged_accounts"), stored
    )
