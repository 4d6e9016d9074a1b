import math
from pathlib import Path
from unittest.mock import Mock

import pytest

from flowsieve.operators import centrality, in_task, path_estimates, path_search
from flowsieve.operators.centrality import (
    AccountGraph,
    CentralityMethod,
    account_centrality,
)
from flowsieve.operators.cycles import strongly_connected_components
from flowsieve.operators.path_estimates import ErrorTolerance
from flowsieve.operators.regions import partition_at_hubs
from flowsieve.operators.skew import find_hot_keys
from flowsieve.operators.traversal import Traversal
from flowsieve.session import ROWS_PER_TASK_SETTING
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import checkpoint, scratch_folder, scratch_scope
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_sorted_tuples,
)


def make_edges_df(spark, pairs):
    return checkpoint(
        create_small_dataframe(
            spark, sorted(set(pairs)), "src string, dst string"
        ).coalesce(2)
    )


def compute_path_sums(edges, method=centrality.EXACT):
    return centrality.path_sums(AccountGraph.of(edges), method)


def add_leaf_nodes(pairs):
    """Attach an inbound, outbound or bidirectional leaf node to most accounts."""
    leaf_edges = []
    for i, account in enumerate(
        sorted({account for pair in pairs for account in pair})
    ):
        inbound = (f"leaf{i}", account)
        outbound = (account, f"leaf{i}")
        leaf_edges += [[], [inbound], [outbound], [inbound, outbound]][i % 4]
    return pairs + leaf_edges


def make_two_hub_graph():
    """Build small subgraphs upstream of two hubs, with a path from hub0 through hub1 to a downstream subgraph."""
    pairs = [
        ("hub0", "hub1"),
        ("hub1", "out0"),
        *brute_force.random_pairs(0, 5, 9, prefix="out"),
    ]
    for i in range(50):
        pairs += [
            (f"m{i}-0", f"hub{i % 2}"),
            *brute_force.random_pairs(i, 4, 5, prefix=f"m{i}-"),
        ]
    return pairs


def make_well_connected_graph(num_accounts):
    """Build a random graph in which nearly every account can reach nearly every other."""
    return brute_force.random_pairs(5, num_accounts, 5 * num_accounts, prefix="w")


def assert_exact(sums, pairs):
    expected = {
        account: pytest.approx(values)
        for account, values in brute_force.path_sums(pairs).items()
        if values[0]
    }
    assert {
        account: tuple(values)
        for account, *values in sums.filter("reach_count != 0").collect()
    } == expected


@pytest.fixture
def far_search(monkeypatch):
    monkeypatch.setattr(
        path_search,
        "search_by_joins",
        search_spy := Mock(wraps=path_search.search_by_joins),
    )
    return search_spy


def test_centrality_matches_known_values_on_small_graphs(spark):
    diamond_with_tail = [
        ("a1", "a2"),
        ("a1", "a3"),
        ("a2", "a4"),
        ("a3", "a4"),
        ("a4", "a5"),
    ]
    cycle_with_reverse_edge = [("b1", "b2"), ("b2", "b3"), ("b3", "b1"), ("b2", "b1")]
    small_components = [
        ("c1", "c3"),
        ("c2", "c3"),
        ("d1", "d1"),
        ("e1", "e2"),
        ("f1", "f2"),
        ("f2", "f1"),
    ]
    actual = collect_by_key(
        account_centrality(
            make_edges_df(
                spark, diamond_with_tail + cycle_with_reverse_edge + small_components
            )
        ),
        "account",
    )
    expected = dict.fromkeys(["a1", "c1", "c2", "d1", "e1"], (0, 0)) | dict.fromkeys(
        ["c3", "e2", "f1", "f2"], (1, 0)
    )
    expected |= {
        "a2": (1 / 4, 1 / 12),
        "a3": (1 / 4, 1 / 12),
        "a4": (9 / 16, 1 / 4),
        "a5": (1 / 2, 0),
    }
    expected |= {"b1": (1, 1 / 2), "b2": (2 / 3, 1 / 2), "b3": (2 / 3, 0)}
    assert {
        account: (row.closeness, row.betweenness) for account, row in actual.items()
    } == expected


def test_bidirectional_star_skips_join_based_search(spark, far_search):
    num_leaves = 200_000
    star = spark.range(num_leaves).selectExpr(
        "stack(2, 'hub', string(id), string(id), 'hub') AS (src, dst)"
    )
    sums = (
        compute_path_sums(checkpoint(star))
        .groupBy(*path_search.PATH_SUM_COLUMNS)
        .count()
    )
    assert collect_sorted_tuples(sums) == [
        (num_leaves, num_leaves, num_leaves * (num_leaves - 1), 1),
        (num_leaves, 2 * num_leaves - 1, 0, num_leaves),
    ]
    far_search.assert_not_called()


def test_graph_exceeding_task_size_is_searched_in_bounded_regions(
    spark, setting, far_search
):
    setting(ROWS_PER_TASK_SETTING, "60")
    pairs = make_two_hub_graph()
    assert_exact(
        compute_path_sums(make_edges_df(spark, add_leaf_nodes(pairs))),
        add_leaf_nodes(pairs),
    )
    far_search.assert_not_called()

    edges = make_edges_df(spark, pairs)
    region_edges = partition_at_hubs(edges, find_hot_keys(edges, "src", "dst")).edges
    assert (
        max(size for _, size in region_edges.groupBy("region").count().collect())
        <= 120
        < edges.count()
    )
    assert collect_sorted_tuples(region_edges.filter("is_own"), "src", "dst") == sorted(
        set(pairs)
    )


def test_small_subgraphs_upstream_of_large_subgraph_skip_join_based_search(
    spark, setting
):
    setting(ROWS_PER_TASK_SETTING, "2500")
    upstream = [("hub", "w1"), *((f"payer{i}", "hub") for i in range(60))]
    edges = make_edges_df(spark, make_well_connected_graph(900) + upstream)
    regions = partition_at_hubs(edges, find_hot_keys(edges, "src", "dst"))
    assert regions.far_reaching is None
    assert collect_sorted_tuples(
        regions.edges.filter("is_own"), "src", "dst"
    ) == collect_sorted_tuples(edges)
    payer_region = regions.edges.filter("is_own AND src = 'payer0'").first().region
    assert set(make_well_connected_graph(900)) <= set(
        collect_sorted_tuples(
            regions.edges.filter(f"region = {payer_region}"), "src", "dst"
        )
    )


@pytest.fixture
def impatient_tasks(setting, monkeypatch):
    """Fit a small graph in one region, but limit the step budget so its task stops after a few source nodes."""
    setting(ROWS_PER_TASK_SETTING, "4000")
    monkeypatch.setattr(path_search, "_SEARCH_STEPS_PER_TASK_ROW", 1)
    monkeypatch.setattr(in_task, "_SEARCH_STEPS_IN_MEMORY", 1000)


def test_expensive_region_search_is_split_across_tasks(
    spark, impatient_tasks, far_search, monkeypatch
):
    monkeypatch.setattr(
        path_search,
        "_search_in_tasks",
        search_spy := Mock(wraps=path_search._search_in_tasks),
    )
    pairs = add_leaf_nodes(make_well_connected_graph(60))
    assert_exact(compute_path_sums(make_edges_df(spark, pairs)), pairs)
    assert search_spy.call_args.args[0].select("helper").distinct().count() > 1
    far_search.assert_not_called()


def test_high_reach_accounts_use_join_based_search_with_bounded_scratch_space(
    spark, tiny_tasks, far_search, monkeypatch
):
    pairs = add_leaf_nodes(
        [
            *make_well_connected_graph(40),
            ("w1", "small0"),
            *brute_force.random_pairs(1, 5, 8, prefix="small"),
        ]
    )
    pairs += brute_force.random_pairs(2, 5, 8, prefix="apart")
    original_walk_out = path_search._walk_out
    scratch_table_counts = []

    def record_scratch_table_count(graph, sources):
        scratch_table_counts.append(
            len(
                list(Path(scratch_folder(spark).removeprefix("file:")).parent.iterdir())
            )
        )
        return original_walk_out(graph, sources)

    monkeypatch.setattr(path_search, "_walk_out", record_scratch_table_count)
    monkeypatch.setattr(path_search, "_PAIRS_PER_TASK_ROW", 7)
    with scratch_scope(spark):
        assert_exact(compute_path_sums(make_edges_df(spark, pairs)), pairs)
        source_accounts = [
            row.account for row in far_search.call_args.args[1].collect()
        ]
    assert "w1" in source_accounts and not any(
        account.startswith("apart") for account in source_accounts
    )
    assert len(scratch_table_counts) > 2 and len(set(scratch_table_counts[1:])) == 1


def test_large_compressible_frontier_is_not_broadcast(spark):
    frontier = checkpoint(
        spark.range(200_000).selectExpr("string(id % 50) AS start", "'a' AS account")
    )
    next_frontier = Traversal(
        make_edges_df(spark, [("a", "b"), *make_well_connected_graph(2000)])
    ).step(frontier, 200_000)
    assert "Broadcast" not in get_physical_plan(next_frontier)
    assert collect_sorted_tuples(next_frontier.groupBy("src", "account").count()) == [
        ("a", "b", 200_000)
    ]


def test_logsumexp_paths_handles_counts_beyond_double_range(spark):
    log_counts = [("a", 2000.0), ("a", 2000.0), ("a", 0.0), ("b", 499.5), ("b", 500.5)]
    log_totals = path_search.logsumexp_paths(
        create_small_dataframe(spark, log_counts, "account string, log_paths double"),
        ["account"],
    )
    assert dict(collect_sorted_tuples(log_totals)) == pytest.approx(
        {"a": 2000 + math.log(2), "b": 499.5 + math.log(1 + math.e)}
    )


def test_path_sums_are_exact_for_subgraphs_attached_to_hubs(spark, monkeypatch):
    monkeypatch.setattr(centrality, "TWO_WAY_HUB_DEGREE", 6)
    pairs = [
        ("hub0", "hub1"),
        ("hub1", "w0"),
        ("w1", "hub0"),
        ("w2", "hub1"),
        *make_well_connected_graph(8),
    ]
    for i in range(45):
        hub = f"hub{i % 3}"
        subgraph = brute_force.random_pairs(i, 4, 6, prefix=f"l{i}-")
        pairs += (
            subgraph
            + [(hub, subgraph[0][0]), (subgraph[1][1], hub), (subgraph[2][0], hub)][
                i % 5 == 0 : 1 + i % 7
            ]
        )
    assert_exact(
        compute_path_sums(make_edges_df(spark, add_leaf_nodes(pairs))),
        add_leaf_nodes(pairs),
    )


def test_hub_with_many_triangles_matches_closed_form(spark, far_search):
    n = 100_000
    edge_exprs = "'hub', 'a' || id, 'a' || id, 'b' || id, 'b' || id, 'hub'"
    sums = compute_path_sums(
        checkpoint(spark.range(n).selectExpr(f"stack(3, {edge_exprs}) AS (src, dst)"))
    )
    assert collect_sorted_tuples(
        sums.groupBy(*path_search.PATH_SUM_COLUMNS).count()
    ) == [
        (2 * n, 3 * n, 4 * n * (n - 1) + n, 1),
        (2 * n, 5 * n - 2, 2 * n - 1, n),
        (2 * n, 7 * n - 4, 2 * n - 1, n),
    ]
    far_search.assert_not_called()


def assert_within_bounds(estimated, exact):
    """Assert that the estimates are within tolerance but not exact, which confirms that sampling was used."""
    estimated, exact = collect_by_key(estimated, "account"), collect_by_key(
        exact, "account"
    )
    closeness_errors = [
        abs(estimated[account].closeness / row.closeness - 1)
        for account, row in exact.items()
        if row.closeness
    ]
    assert 0 < sorted(closeness_errors)[len(closeness_errors) * 95 // 100] < 0.1
    betweenness_errors = [
        estimated[account].betweenness - row.betweenness
        for account, row in exact.items()
    ]
    assert max(map(abs, betweenness_errors)) <= 0.25 * max(
        row.betweenness for row in exact.values()
    )
    assert abs(sum(betweenness_errors)) <= 0.25 * sum(
        row.betweenness for row in exact.values()
    )
    for account, row in exact.items():
        assert bool(estimated[account].closeness) == bool(row.closeness)
        assert row.betweenness or not estimated[account].betweenness


def test_sample_grows_until_estimates_converge_on_uniform_graph(spark, monkeypatch):
    monkeypatch.setattr(
        path_estimates,
        "_times_drawn",
        sampling_spy := Mock(wraps=path_estimates._times_drawn),
    )
    upstream_chain = [(f"u{i}", f"u{i + 1}") for i in range(30)] + [("u30", "w1")]
    edges = make_edges_df(
        spark, add_leaf_nodes(make_well_connected_graph(1500) + upstream_chain)
    )
    assert_within_bounds(
        account_centrality(
            edges, CentralityMethod(accuracy=ErrorTolerance(starts=256))
        ),
        account_centrality(edges),
    )
    assert any(offset > 0 for (offset, _), _ in sampling_spy.call_args_list)


def test_small_sample_on_hub_graph_is_accurate_and_independent_of_task_size(
    spark, setting, far_search, monkeypatch
):
    monkeypatch.setattr(path_search, "_PAIRS_PER_TASK_ROW", 5000)
    triangles = [
        pair
        for n in range(800)
        for pair in (("hub", f"a{n}"), (f"a{n}", f"b{n}"), (f"b{n}", "hub"))
    ]
    edges = make_edges_df(spark, add_leaf_nodes(triangles))
    method = CentralityMethod(accuracy=ErrorTolerance(starts=256))
    in_task_estimates = checkpoint(account_centrality(edges, method))
    assert_within_bounds(in_task_estimates, account_centrality(edges))
    far_search.assert_not_called()
    setting(ROWS_PER_TASK_SETTING, "1000")
    assert_same_rows(account_centrality(edges, method), in_task_estimates)
    assert 0 < far_search.call_args_list[0].args[1].count() < 512


def test_adaptive_closeness_sampling_partitions_graph_once(spark, monkeypatch):
    monkeypatch.setattr(
        path_search,
        "cut_into_regions",
        partition_spy := Mock(wraps=path_search.cut_into_regions),
    )
    pairs = [
        (sender, receiver)
        for sender, receiver in make_two_hub_graph()
        if sender != receiver
    ]
    sums = collect_by_key(
        compute_path_sums(
            make_edges_df(spark, pairs),
            CentralityMethod(with_shares=False, accuracy=ErrorTolerance(32)),
        ),
        "account",
    )
    partition_spy.assert_called_once()
    expected_upstream = {
        account: tuple(values[:2])
        for account, values in brute_force.path_sums(pairs).items()
        if "-" in account
    }
    assert {
        account: sums[account][1:3] for account in expected_upstream
    } == expected_upstream


def test_strongly_connected_components_of_mixed_sizes_match_brute_force(
    spark, tiny_tasks
):
    small_cycles = [
        (f"r{cycle}-{i}", f"r{cycle}-{(i + 1) % 3}")
        for cycle in range(3)
        for i in range(3)
    ]
    pairs = [
        *make_well_connected_graph(30),
        *small_cycles,
        ("r0-0", "r1-0"),
        ("r1-1", "w1"),
        ("w2", "r2-0"),
        *make_two_hub_graph(),
    ]
    edges = make_edges_df(spark, pairs)
    components = strongly_connected_components(
        edges, find_hot_keys(edges, "src", "dst")
    )
    assert collect_sorted_tuples(components) == sorted(
        brute_force.strong_components(pairs).items()
    )
