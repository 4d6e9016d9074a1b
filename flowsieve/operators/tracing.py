"""Graph queries that start from seed accounts: those in an investigator's cases or in known laundering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lag,
    lit,
    sort_array,
    timestamp_seconds,
)

from flowsieve.functions.arrays import count_below
from flowsieve.functions.common import quoted_columns
from flowsieve.functions.times import SECONDS_PER_DAY, utc_day
from flowsieve.operators.edges import (
    collapse_edges,
    distinct_edges,
    explode_endpoints,
    edge_list,
    drop_self_loops,
)
from flowsieve.operators.skew import find_hot_keys, lookup, lookup_ends
from flowsieve.operators.timeline import filter_timed_links
from flowsieve.operators.traversal import Traversal
from flowsieve.sources.scratch import checkpoint

_MIN_EPOCH = -(2**62)


def get_case_members(case_accounts: DataFrame) -> DataFrame:
    """Return the distinct accounts of each case. Null accounts match nothing and are dropped."""
    return (
        case_accounts.filter(col("account").isNotNull())
        .select("case_id", "account")
        .distinct()
    )


def lookup_components(
    entries: DataFrame, assignment: DataFrame, component_stats: DataFrame
) -> DataFrame:
    """Enrich each entry with its account's component and component statistics, or nulls for an unknown account."""
    matched = checkpoint(
        assignment.join(entries.select("account").distinct(), "account", "left_semi")
    )
    enriched = lookup(matched, component_stats, "component_id", "account")
    return lookup(entries, enriched, "account", "entry_id", "left").select(
        *entries.columns, *component_stats.columns
    )


def find_induced_transactions(
    payments: DataFrame, case_accounts: DataFrame
) -> DataFrame:
    """Return each payment once per case that contains both of its accounts, with the ``case_id``.

    Each edge is joined to cases on the endpoint with fewer cases, which avoids a join explosion for
    hubs with many cases and many payments.
    """
    members = checkpoint(get_case_members(case_accounts))
    cases_per_account = members.groupBy("account").agg(count("*").alias("cases"))
    hot_keys = find_hot_keys(payments, "sender", "receiver", ("sender", "receiver"))
    edges = lookup_ends(
        distinct_edges(payments), cases_per_account, hot=hot_keys
    ).selectExpr(
        "src AS sender",
        "dst AS receiver",
        "if(src_cases <= dst_cases, src, dst) AS rarer",
        "if(src_cases <= dst_cases, dst, src) AS account",
    )
    case_edges = (
        lookup(
            edges,
            members.withColumnRenamed("account", "rarer"),
            "rarer",
            "account",
            hot=hot_keys,
        )
        .transform(checkpoint)
        .transform(lookup, members, ("case_id", "account"), "rarer", "left_semi")
        .select("case_id", "sender", "receiver")
    )
    case_payments = lookup(
        payments, case_edges, ("sender", "receiver"), "txn_id", hot=hot_keys
    )
    return case_payments.select("case_id", *quoted_columns(payments))


def find_nearest_flagged(payments: DataFrame) -> DataFrame:
    """For each account, find the nearest account with a flagged payment and its undirected hop distance.

    Ties are broken by smallest account. Both values are null if no flagged payment is reachable.
    """
    edges = checkpoint(
        explode_endpoints(collapse_edges(payments), "flagged_count")
        .groupBy(col("account").alias("src"), col("counterparty").alias("dst"))
        .agg((F.max("flagged_count") > 0).alias("is_flagged"))
    )
    seeds = edges.filter("is_flagged").selectExpr(
        "src AS account", "struct(0 AS hops, src AS nearest_flagged) AS value"
    )
    nearest = Traversal(edges).spread_minimum(
        seeds, expr("struct(value.hops + 1 AS hops, value.nearest_flagged)")
    )
    return (
        edges.selectExpr("src AS account")
        .distinct()
        .join(nearest, "account", "left")
        .select("account", "value.*")
    )


def trace_funds(payments: DataFrame, case_accounts: DataFrame) -> DataFrame:
    """For each case, return the non-member accounts its funds could have reached and the earliest arrival times.

    Funds propagate along an edge with its next payment at or after the arrival time. Only the earliest arrival
    at an account is tracked, since it can follow every payment that a later arrival can.
    """
    members = checkpoint(get_case_members(case_accounts))
    arrival_time = col("value")
    payment_times = col("times")
    reached = Traversal(checkpoint(_build_edge_time_index(payments))).spread_minimum(
        members.withColumn("value", lit(_MIN_EPOCH)),
        passed_on=get(
            payment_times, count_below(payment_times, arrival_time, SECONDS_PER_DAY)
        ),
        where=arrival_time.between(col("serves_from"), col("serves_until")),
        by=["case_id"],
    )
    return reached.join(members, ["case_id", "account"], "left_anti").select(
        "case_id", "account", timestamp_seconds(arrival_time).alias("first_reached")
    )


def _build_edge_time_index(payments: DataFrame) -> DataFrame:
    """Index sorted payment times by edge and day, with the range of arrival times whose next payment is that day.

    Each arrival then matches at most one row per edge, rather than every payment on a high-volume edge.
    """
    daily_edges = (
        drop_self_loops(edge_list(filter_timed_links(payments), "event_epoch"))
        .groupBy("src", "dst", utc_day(col("event_epoch")).alias("day"))
        .agg(
            sort_array(collect_set("event_epoch")).alias("times"),
            F.max("event_epoch").alias("serves_until"),
        )
    )
    prev_range_end = lag("serves_until").over(
        Window.partitionBy("src", "dst").orderBy("day")
    )
    return daily_edges.withColumn(
        "serves_from", coalesce(prev_range_end + 1, lit(_MIN_EPOCH))
    ).drop("day")
