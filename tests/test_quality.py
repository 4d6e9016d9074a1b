"""Tests for duplicate payment detection."""

from unittest.mock import Mock

from pyspark.sql.functions import col

from flowsieve.operators import quality
from tests.support import collect_by_key, make_df, make_payment, collect_sorted_tuples


def make_payments_with_duplicates(spark):
    duplicates = (
        [{"amount": float("nan")}] * 2
        + [{"amount": 0.0}, {"amount": -0.0}]
        + [{"amount": None}] * 20
    )
    row_overrides = [{"amount": 1.0 + i} for i in range(30)] + duplicates
    return make_df(
        spark,
        (
            make_payment(i, "a", "b", **overrides)
            for i, overrides in enumerate(row_overrides)
        ),
    )


def test_only_candidate_duplicates_are_fully_compared(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(
        quality, "_first_repeat", spy := Mock(wraps=quality._first_repeat)
    )
    assert collect_by_key(
        quality.count_rule_violations(make_payments_with_duplicates(spark)), "rule_name"
    )["repeated_payment"][1:] == (21, 31, 54)
    assert collect_sorted_tuples(spy.call_args.args[0], "txn_id") == [
        (txn_id,) for txn_id in range(30, 54)
    ]


def test_hash_collision_is_not_counted_as_duplicate(spark):
    df = make_payments_with_duplicates(spark).withColumn(
        "channel", col("txn_id").cast("string")
    )
    assert collect_by_key(quality.count_rule_violations(df), "rule_name")[
        "repeated_payment"
    ][1:] == (0, None, 54)
