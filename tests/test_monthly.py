"""Tests for monthly graph metrics with recurring payments."""

from datetime import date
from unittest.mock import Mock

from flowsieve.operators import monthly
from tests.support import make_df, make_payment, collect_sorted_tuples


def make_recurring_payments(spark):
    """Build four monthly payments between the same two accounts, with the third one flagged."""
    months = range(1, 5)
    return make_df(
        spark,
        (
            make_payment(n, "a", "b", txn_date=f"2024-0{n}-01", label=int(n == 3))
            for n in months
        ),
    )


def test_monthly_growth_skips_duplicate_edges_but_reports_all_months(
    spark, monkeypatch
):
    monkeypatch.setattr(
        monthly,
        "_with_earlier_networks",
        spy := Mock(wraps=monthly._with_earlier_networks),
    )
    growth = collect_sorted_tuples(
        monthly.compute_monthly_growth(make_recurring_payments(spark))
    )
    assert growth == [
        (date(2024, month, 1), 2, 1, 2, int(month >= 3)) for month in range(1, 5)
    ]
    assert collect_sorted_tuples(spy.call_args.args[0], "month") == [
        (date(2024, 1, 1),),
        (date(2024, 3, 1),),
    ]


def test_duplicate_edges_get_features_without_being_merged(spark, monkeypatch):
    original_merge = monthly._merge
    merged_months = set()

    def merge_spy(df, scope):
        merged_months.update(row.month.month for row in df.collect())
        return original_merge(df, scope)

    monkeypatch.setattr(monthly, "_merge", merge_spy)
    features = collect_sorted_tuples(
        monthly.compute_features_at_month_start(make_recurring_payments(spark))
    )
    assert features == [
        (1, 0, 0, 0, False),
        *((month, 2, 1, 0, True) for month in (2, 3, 4)),
    ]
    assert merged_months == {1, 3}
