"""Tests for which payments the model jobs join with account data."""

import pytest
from flowsieve.operators import features
from flowsieve.plans import classification
from tests.support import make_payment, collect_sorted_tuples, write_tables


@pytest.fixture
def data(tmp_path):
    """Write ten synthetic payments, with IDs 0 and 1 as the most recent."""
    rows = [
        make_payment(
            n, "a", "b", txn_date=f"2024-3-{20 - n}", amount=float(n), label=n % 2
        )
        for n in range(10)
    ]
    return write_tables(tmp_path / "data", payments=rows)


@pytest.fixture
def joined(monkeypatch):
    """Capture each payments DataFrame passed to the account lookup join."""
    captured_dfs = []
    original_lookup = features.lookup_ends

    def spy_lookup(payments, *args, **kwargs):
        captured_dfs.append(payments)
        return original_lookup(payments, *args, **kwargs)

    monkeypatch.setattr(features, "lookup_ends", spy_lookup)
    return captured_dfs


def test_feature_ranking_joins_only_training_rows(spark, data, joined):
    coefficients_df = classification.linear_coefficients(spark, data)
    assert collect_sorted_tuples(coefficients_df.groupBy("model").count()) == [
        ("linear_svm", 15),
        ("logistic_regression", 15),
    ]
    assert [collect_sorted_tuples(payments, "txn_id") for payments in joined] == [
        [(n,) for n in range(2, 10)]
    ]
