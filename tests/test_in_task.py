"""Property-based and unit tests for the array-based graph algorithms that run within a task."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.operators import in_task
from flowsieve.operators.path_search import PATH_SUM_COLUMNS
from tests import brute_force

names = st.sampled_from(["", "7", "007", "é", "Ａ", "\U0001f4b0", *"abcdefgh"])
given_any_graph = given(
    st.lists(st.tuples(names, names), min_size=1, max_size=30, unique=True)
)
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


def region(pairs, start_lot=lambda account: random.Random(account).random()):
    defaults = {
        "region": 0,
        "src_feeders": 0,
        "src_feeder_hops": 0,
        "dst_drains": 0,
        "scale": 1,
        "tally": 0,
    }
    return pa.Table.from_pylist(
        [
            {"src": src, "dst": dst, "start_lot": start_lot(src)} | defaults
            for src, dst in pairs
        ]
    )


def as_dict(table):
    return {
        account: tuple(values) for account, *values in zip(*table.to_pydict().values())
    }


def assert_path_sums(pairs):
    reachable = brute_force.shortest_paths(pairs)
    expected = {
        account: (*sums, len(reachable[account]) - 1)
        for account, sums in brute_force.path_sums(pairs).items()
    }
    actual = as_dict(
        in_task.compute_region_path_sums(region(pairs)).select(
            ["account", *PATH_SUM_COLUMNS, "onward"]
        )
    )
    assert actual == {
        account: pytest.approx(sums) for account, sums in expected.items() if any(sums)
    }


@hypothesis_settings
@given_any_graph
def test_block_roots_maps_each_account_to_min_id_in_component(pairs):
    (roots,) = in_task.block_roots(region(pairs).to_batches(4), block_rows=100)
    assert as_dict(roots) == {
        account: (root,) for account, root in brute_force.components(pairs).items()
    }


def test_oversized_partition_is_processed_in_blocks():
    chain = region([(f"{i:02}", f"{i + 1:02}") for i in range(40)])
    assert [
        roots.num_rows
        for roots in in_task.block_roots(chain.to_batches(5), block_rows=10)
    ] == [11] * 4


@hypothesis_settings
@given_any_graph
def test_path_sums_match_brute_force(pairs):
    assert_path_sums(pairs)


def test_path_sums_match_brute_force_with_low_memory_limit(monkeypatch):
    monkeypatch.setattr(in_task, "_SEARCH_STEPS_IN_MEMORY", 100)
    assert_path_sums(set(brute_force.random_pairs(1, accounts=60, edges=130)))


def test_search_stops_when_step_budget_is_exhausted(monkeypatch):
    monkeypatch.setattr(in_task, "_SEARCH_STEPS_IN_MEMORY", 500)
    cycle = region(
        [(str(i), str((i + 1) % 100)) for i in range(100)],
        lambda account: int(account) / 100,
    )
    actual = in_task.compute_region_path_sums(cycle, max_steps=2000)
    num_sources_searched = sum(
        sample_key < actual["searched_to"][0].as_py()
        for sample_key in cycle["start_lot"].to_pylist()
    )
    assert (
        20 <= num_sources_searched <= 25
        and sum(actual["reach_count"].to_pylist()) == 99 * num_sources_searched
    )


def test_handles_path_counts_beyond_double_range():
    num_diamonds = 1100
    pairs = [
        pair
        for i in range(num_diamonds)
        for side in "lr"
        for pair in ((f"joint{i}", f"{side}{i}"), (f"{side}{i}", f"joint{i + 1}"))
    ]
    single_source_region = region(pairs, start_lot={"joint0": 0.5}.get)
    actual = as_dict(
        in_task.compute_region_path_sums(single_source_region).select(
            ["account", *PATH_SUM_COLUMNS]
        )
    )
    assert actual["joint1"][2] == pytest.approx(3 * (num_diamonds - 1))
    assert actual[f"l{num_diamonds - 1}"][2] == pytest.approx(0.5)


@hypothesis_settings
@given_any_graph
def test_strongly_connected_components_match_brute_force(pairs):
    expected = {
        account: (component_id,)
        for account, component_id in brute_force.strong_components(pairs).items()
    }
    assert as_dict(in_task.region_cycles(region(pairs))) == expected
