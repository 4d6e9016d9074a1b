"""Per-account degree metrics for the payment graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from flowsieve.functions.common import quoted_columns
from flowsieve.operators.edges import explode_endpoints, edge_list


def account_degrees(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the payments received and sent per account, with any extra aggregates. Supports streaming input.

    Repeated payments are all counted, and a self-payment counts towards both in-degree and out-degree.
    """
    is_sent = col("is_sent")
    return (
        explode_endpoints(edge_list(payments, "*"), *quoted_columns(payments))
        .groupBy("account")
        .agg(
            count_if(~is_sent).alias("in_degree"),
            count_if(is_sent).alias("out_degree"),
            count("*").alias("degree"),
            *extra_aggs,
        )
    )


def account_roles(degrees: DataFrame) -> DataFrame:
    """Flag sources (no incoming payments) and sinks (no outgoing payments)."""
    return degrees.withColumns(
        {"is_source": col("in_degree") == 0, "is_sink": col("out_degree") == 0}
    )


def estimate_counterparties(payments: DataFrame, precision: int = 11) -> DataFrame:
    """Return each account's exact degree and approximate distinct counts of its payers and payees.

    A Theta sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that cardinality and
    is unaffected by duplicates or row order.
    """

    def estimate_distinct(condition: Column) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(when(condition, xxhash64("counterparty")), precision)
        )

    return (
        explode_endpoints(edge_list(payments))
        .groupBy("account")
        .agg(
            count("*").alias("degree"),
            estimate_distinct(~col("is_sent")).alias("payers_estimate"),
            estimate_distinct(col("is_sent")).alias("payees_estimate"),
        )
    )
