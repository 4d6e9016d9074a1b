"""Tests for account features when small connected components are processed locally within tasks."""

from flowsieve.operators import features
from flowsieve.session import ROWS_PER_TASK_SETTING
from tests.brute_force import random_pairs
from tests.support import make_payments_from_pairs, collect_sorted_tuples


def test_only_large_components_use_joins_and_both_strategies_match(
    spark, setting, monkeypatch
):
    small_component_pairs = [
        (f"{seed}-{src}", f"{seed}-{dst}")
        for seed in range(30)
        for src, dst in random_pairs(seed, accounts=12, edges=1 + seed)
    ]
    edge_case_pairs = [
        ("loop", "loop"),
        ("a", "b"),
        ("b", "a"),
        ("a", "b"),
        ("", "é"),
        ("é", "é"),
        (None, "a"),
        ("c", None),
    ]
    large_component_pairs = [(f"ring{i}", f"ring{(i + 1) % 50}") for i in range(50)]
    payments_df = make_payments_from_pairs(
        spark, small_component_pairs + edge_case_pairs + large_component_pairs
    )
    expected_df = features.account_features(payments_df)

    joined_edge_counts = []
    original_features_by_joins = features._features_by_joins

    def features_by_joins_spy(edges, *args):
        joined_edge_counts.append(edges.count())
        return original_features_by_joins(edges, *args)

    monkeypatch.setattr(features, "_features_by_joins", features_by_joins_spy)
    setting(ROWS_PER_TASK_SETTING, "1600")
    actual_df = features.account_features(payments_df)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    small_components_df = features.account_features(
        make_payments_from_pairs(spark, small_component_pairs + edge_case_pairs)
    )
    assert collect_sorted_tuples(small_components_df) == collect_sorted_tuples(
        expected_df.filter("component_id != 'ring0'")
    )
    assert joined_edge_counts == [len(large_component_pairs)]
