"""Investigation queries for cases, laundering rings and graph connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import centrality, cycles, monthly, subgroups, tracing, triage
from flowsieve.operators.components import connected_components
from flowsieve.plans import inputs


def component_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each case account's component, with its size and flagged payment count."""
    payments = inputs.payments(spark, data_dir)
    assignment = connected_components(payments)
    component_stats = triage.summarize_component_flags(payments, assignment).select(
        "component_id", "node_count", "flagged_count"
    )
    return tracing.lookup_components(
        inputs.case_accounts(spark, data_dir), assignment, component_stats
    )


def induced_case_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments in the subgraph induced by each case's accounts."""
    induced = tracing.find_induced_transactions(
        inputs.payments(spark, data_dir), inputs.case_accounts(spark, data_dir)
    )
    return induced.select("case_id", "txn_id", "sender", "receiver", "amount", "label")


def case_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that each case's funds could have reached, with the earliest arrival time."""
    return tracing.trace_funds(
        inputs.payments(spark, data_dir), inputs.case_accounts(spark, data_dir)
    )


def hops_to_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest account with a flagged payment."""
    return tracing.find_nearest_flagged(inputs.payments(spark, data_dir))


def flagged_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the laundering rings formed by flagged payments, each with its parent component."""
    return subgroups.find_laundering_rings(inputs.payments(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components, in which funds can cycle back to their origin."""
    return cycles.find_cycle_groups(inputs.payments(spark, data_dir))


def component_key_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with the highest betweenness in each component that has flagged payments."""
    return centrality.key_accounts(inputs.payments(spark, data_dir))


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split components into subgroups by removing the edges of hub accounts."""
    return subgroups.find_subgroups_without_hubs(inputs.payments(spark, data_dir))


def location_silo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the components visible to each bank location with those of the full graph."""
    return subgroups.compare_location_silos(inputs.payments(spark, data_dir))


def monthly_component_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly component statistics over the cumulative payment graph."""
    return monthly.compute_monthly_growth(inputs.payments(spark, data_dir))


def component_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank components by alert count to build an investigation queue for each monitor."""
    payments = inputs.payments(spark, data_dir)
    return triage.build_alert_queues(
        payments, connected_components(payments), inputs.monitor_scores(spark, data_dir)
    )
