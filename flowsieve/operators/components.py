"""Weakly connected components of the payment graph (account networks).

A ``component_id`` is the smallest account in the component, so it is independent of row order and
partitioning. An *assignment* is a table mapping ``account`` to ``component_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    instr,
    least,
    lit,
    row_number,
    substr,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from flowsieve.operators.edges import accounts, distinct_edges, drop_self_loops
from flowsieve.operators.in_task import block_roots
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup, lookup_ends
from flowsieve.session import rows_per_task, small_table_threshold, task_count
from flowsieve.sources.scratch import checkpoint, checkpoint_and_clean_up


def connected_components(payments: DataFrame) -> DataFrame:
    """Assign a component to every account involved in a linked payment."""
    return link_components(checkpoint(distinct_edges(payments)))


def link_components(links: DataFrame) -> DataFrame:
    """Compute the component assignment for a materialized table of distinct ``src``, ``dst`` links.

    Each pass partitions the links and finds the connected components within each partition. An account
    that appears in several partitions connects their local components, and these connections become the
    links of the next pass. The graph contracts by a constant factor per pass regardless of its diameter,
    so the number of passes is logarithmic in its size.
    """
    return checkpoint_and_clean_up(
        links.sparkSession, partial(_merge_in_passes, links.select("src", "dst"))
    )


def _merge_in_passes(links: DataFrame) -> DataFrame:
    spark = links.sparkSession
    num_links = links.count()
    num_partitions = task_count(spark, num_links)
    passes: list[tuple[DataFrame, int]] = []
    while num_partitions > 1:
        hot = find_hot_keys(links, "src", "dst", at_most=num_links)
        merged = checkpoint(
            _merge_within_tasks(
                _partition_links(links, num_partitions, hot, seed=len(passes))
            )
        )
        passes.append(
            (merged.filter("is_first").select("account", "component_id"), num_links)
        )
        links = drop_self_loops(merged.selectExpr("root AS src", "component_id AS dst"))
        num_links = links.count()
        if num_links > small_table_threshold(spark):
            links = checkpoint(links.distinct())
            num_links = links.count()
        num_partitions = task_count(spark, num_links, at_least=1)
    # The remaining links fit in a single block, so its roots are final.
    assignment = _find_local_roots(links.repartition(1)).toDF("account", "component_id")
    for depth, (pass_assignment, num_links) in enumerate(reversed(passes)):
        hot = find_hot_keys(pass_assignment, "component_id", at_most=num_links)
        id_mapping = checkpoint(assignment) if depth else assignment
        assignment = _relabel(pass_assignment, id_mapping, "left", hot).drop(
            "old_component_id"
        )
    return assignment


def _partition_links(
    links: DataFrame, num_partitions: int, hot: HotKeys, seed: int
) -> DataFrame:
    """Partition links by the endpoint with the lower seeded hash. A hot key is used only if both endpoints are hot."""
    hashes = {end: xxhash64(end, lit(seed)) for end in ("src", "dst")}
    non_hot_hashes = [
        when(~hot.is_hot(end), end_hash) for end, end_hash in hashes.items()
    ]
    return links.repartition(
        num_partitions, coalesce(least(*non_hot_hashes), least(*hashes.values()))
    )


def _find_local_roots(links: DataFrame) -> DataFrame:
    block_rows = 2 * rows_per_task(links.sparkSession)
    return links.mapInArrow(
        partial(block_roots, block_rows=block_rows), "account string, root string"
    )


def _merge_within_tasks(links: DataFrame) -> DataFrame:
    """Return one row per account and block containing it, with its local root and its smallest root across blocks."""
    account_window = Window.partitionBy("account").orderBy("root")
    return _find_local_roots(links).withColumns(
        {
            "component_id": first("root").over(account_window),
            "is_first": row_number().over(account_window) == 1,
        }
    )


def _relabel(
    assignment: DataFrame, id_mapping: DataFrame, how: str, hot: HotKeys | None = None
) -> DataFrame:
    """Remap component ids using an assignment of old ids to new ones. ``how="inner"`` keeps only remapped rows."""
    new_ids = id_mapping.selectExpr("account AS component_id", "component_id AS new_id")
    return lookup(assignment, new_ids, "component_id", "account", how, hot).selectExpr(
        "account",
        "component_id AS old_component_id",
        "coalesce(new_id, component_id) AS component_id",
    )


def scoped_components(links: DataFrame, scope: str) -> DataFrame:
    """Compute components separately for each value of the non-null column ``scope``, in one ``link_components`` run."""
    prefix = concat(F.hex(col(scope).cast("string")), lit(":"))
    scoped_links = links.select(
        *(concat(prefix, end).alias(end) for end in ("src", "dst"))
    )
    decoded_scope = unhex(substring_index("account", ":", 1)).cast("string")
    id_start = instr("account", ":") + 1
    return link_components(checkpoint(scoped_links)).select(
        decoded_scope.cast(links.schema[scope].dataType).alias(scope),
        *(substr(name, id_start).alias(name) for name in ("account", "component_id")),
    )


def reassigned_accounts(assignment: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Return the assignment rows that new payments add or change, with their ``old_component_id``."""

    def fetch_rows(keys: DataFrame) -> DataFrame:
        return lookup(assignment, keys, keys.columns, "account", "left_semi")

    return merge_links(new_payments, fetch_rows, fetch_rows)


def merge_links(
    new_payments: DataFrame,
    fetch_by_account: Callable[[DataFrame], DataFrame],
    fetch_by_component: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``reassigned_accounts``, but with callbacks that fetch assignment rows by account or by component.

    Each existing account is replaced by its component id, so historical payments are not needed and the
    graph to solve is only as large as the batch.
    """
    edges = checkpoint(distinct_edges(new_payments))
    batch_accounts = accounts(edges)
    existing = checkpoint(fetch_by_account(batch_accounts))
    links = lookup_ends(edges, existing, how="left").select(
        *(coalesce(f"{end}_component_id", end).alias(end) for end in ("src", "dst"))
    )
    merged = link_components(checkpoint(links.distinct()))
    new_accounts = batch_accounts.join(existing, "account", "left_anti")
    id_mapping = checkpoint(
        merged.filter("account != component_id").join(
            new_accounts, "account", "left_anti"
        )
    )
    updated = _relabel(
        checkpoint(
            fetch_by_component(id_mapping.selectExpr("account AS component_id"))
        ),
        id_mapping,
        "inner",
    )
    return updated.unionByName(
        merged.join(new_accounts, "account", "left_semi"), allowMissingColumns=True
    )


def tag_components(
    edges: DataFrame, assignment: DataFrame, spread_by: str = "dst"
) -> DataFrame:
    """Add each edge's component by joining on ``src``; both endpoints are in the same component."""
    return lookup(
        edges, assignment.withColumnRenamed("account", "src"), "src", spread_by
    )


def component_sizes(assignment: DataFrame) -> DataFrame:
    return assignment.groupBy("component_id").agg(count("*").alias("node_count"))


def with_component_columns(
    assignment: DataFrame, component_attrs: DataFrame
) -> DataFrame:
    """Join a table with one row per component onto the accounts of those components."""
    return lookup(assignment, component_attrs, "component_id", "account")


def with_node_count(assignment: DataFrame) -> DataFrame:
    return with_component_columns(assignment, component_sizes(assignment))
