"""Tests for joining account features to payments when the account table is too large to broadcast."""

from flowsieve.operators.features import (
    GROUP_FEATURES,
    NODE_FEATURES,
    enrich_from_history,
    enrich_transactions,
    split_and_enrich,
)
from flowsieve.operators.timeline import split_point, time_split
from tests.support import (
    assert_same_rows,
    make_payments_from_pairs,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_account_join_does_not_sort_payments(spark, tiny_tasks):
    feature_exprs = (f"id + 1 AS {name}" for name in (*GROUP_FEATURES, *NODE_FEATURES))
    features = spark.range(50).selectExpr(
        "string(id) AS account", "'0' AS component_id", *feature_exprs
    )
    pairs = [*((str(i), "7") for i in range(50)), (None, "3"), ("4", "unknown")]
    enriched = enrich_transactions(make_payments_from_pairs(spark, pairs), features)
    assert "Sort" not in get_physical_plan(enriched)
    expected = [
        *((i, i + 1, 8, i + 1) for i in range(50)),
        (50, 0, 4, 0),
        (51, 5, 0, 5),
    ]
    assert (
        collect_sorted_tuples(
            enriched, "txn_id", "sender_degree", "receiver_degree", "group_node_count"
        )
        == expected
    )


def test_timestamps_are_parsed_before_account_join(spark):
    payments = make_payments_from_pairs(
        spark, [("a", "b"), ("b", "c"), ("a", "b"), (None, "c"), ("c", "d")]
    )
    cutoff = split_point(payments)
    enriched = split_and_enrich(payments, cutoff)
    post_join_plan, _ = get_physical_plan(
        enriched.select("is_train", "sender_degree")
    ).split("Join", 1)
    assert "txn_time" not in post_join_plan
    assert_same_rows(
        enriched, time_split(enrich_from_history(payments, cutoff), cutoff)
    )
