import random

import pytest
from pyspark.sql.functions import spark_partition_id

from flowsieve.operators import components
from flowsieve.operators.components import (
    connected_components,
    reassigned_accounts,
    scoped_components,
)
from flowsieve.operators.triage import count_component_roles
from flowsieve.session import ROWS_PER_TASK_SETTING
from tests import brute_force
from tests.support import make_payments_from_pairs, collect_sorted_tuples


@pytest.fixture
def passes(monkeypatch):
    """Record the number of edges per partition for each merge pass."""
    partition_sizes = []
    original_merge = components._merge_within_tasks

    def record_partition_sizes(edges):
        partition_sizes.append(
            [
                count
                for _, count in edges.groupBy(spark_partition_id()).count().collect()
            ]
        )
        return original_merge(edges)

    monkeypatch.setattr(components, "_merge_within_tasks", record_partition_sizes)
    return partition_sizes


@pytest.mark.parametrize("edges", [150, 400])
def test_multi_pass_components_match_brute_force(spark, tiny_tasks, edges):
    pairs = brute_force.random_pairs(edges, accounts=300, edges=edges)
    assert collect_sorted_tuples(
        connected_components(make_payments_from_pairs(spark, pairs))
    ) == sorted(brute_force.components(pairs).items())


def test_compares_accounts_as_strings_and_ignores_edges_with_nulls(spark):
    pairs = [
        ("007", "a"),
        ("7", "b"),
        ("self", "self"),
        ("a", None),
        (None, "b"),
        ("lost", None),
        ("", "c"),
    ]
    expected = {
        "007": "007",
        "a": "007",
        "7": "7",
        "b": "7",
        "self": "self",
        "": "",
        "c": "",
    }
    assert collect_sorted_tuples(
        connected_components(make_payments_from_pairs(spark, pairs))
    ) == sorted(expected.items())


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_converges_in_few_passes(spark, setting, passes, shuffled):
    setting(ROWS_PER_TASK_SETTING, "500")
    accounts = [f"{i:05}" for i in range(10_000)]
    if shuffled:
        random.Random(0).shuffle(accounts)
    assignment = connected_components(
        make_payments_from_pairs(spark, zip(accounts, accounts[1:]))
    )
    assert collect_sorted_tuples(assignment.groupBy("component_id").count()) == [
        ("00000", 10_000)
    ]
    assert len(passes) <= 12


def test_hub_does_not_cause_partition_skew(spark, setting, passes):
    setting(ROWS_PER_TASK_SETTING, "10000")
    payments = spark.range(100_000).selectExpr(
        "'hub' AS sender", "string(id) AS receiver"
    )
    assert collect_sorted_tuples(
        count_component_roles(payments, connected_components(payments))
    ) == [("0", 100_001, 1, 100_000)]
    assert max(passes[0]) < 12_000


def test_incremental_updates_match_full_recompute(spark):
    pairs = brute_force.random_pairs(3, accounts=120, edges=100)
    component_by_account = {}
    for batch in (pairs[:50], pairs[50:70], pairs[60:]):
        assignment = spark.createDataFrame(
            component_by_account.items(), "account string, component_id string"
        )
        updates = reassigned_accounts(
            assignment, make_payments_from_pairs(spark, batch)
        ).collect()
        assert all(
            row.component_id
            != row.old_component_id
            == component_by_account.get(row.account)
            for row in updates
        )
        component_by_account |= {row.account: row.component_id for row in updates}
    assert component_by_account == brute_force.components(pairs)


def test_components_are_isolated_by_scope(spark):
    edges = [("", "a:b", "c"), ("a", "b", "c"), ("a:", "c", "d"), ("a:", "d", ":")]
    assignment = scoped_components(
        spark.createDataFrame(edges, "scope string, src string, dst string"), "scope"
    )
    assert collect_sorted_tuples(assignment.filter("account = 'c'")) == [
        ("", "c", "a:b"),
        ("a", "c", "b"),
        ("a:", "c", ":"),
    ]
