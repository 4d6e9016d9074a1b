"""Query tests on small synthetic payment datasets with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest

from flowsieve.models.drift import input_drift
from flowsieve.models.encoding import FeatureSet
from flowsieve.operators import monthly
from flowsieve.operators.metrics import compute_precision_summary
from flowsieve.operators.tracing import find_nearest_flagged
from flowsieve.plans import investigation, networks
from flowsieve.sources.local import create_small_dataframe
from tests.support import make_df, make_payment, collect_sorted_tuples, write_tables


def make_payment_at(txn_id, sender, receiver, month, second, **overrides):
    return make_payment(
        txn_id,
        sender,
        receiver,
        txn_date=f"2024-{month}-1",
        txn_time=f"0:0:{second}",
        **overrides,
    )


def make_timestamp(month, second):
    return datetime(2024, month, 1, 0, 0, second, tzinfo=UTC)


# Component a is the path a-b-c-d-e plus a reverse edge b->a; component x is the path x-y-z. IDs 9 and 10 are the latest.
PAYMENTS = [
    make_payment_at(1, "b", "c", 1, 5),
    make_payment_at(2, "a", "b", 1, 5, label=1),
    make_payment_at(
        3, "d", "e", 1, 6, sender_location="south", receiver_location="south"
    ),
    make_payment_at(4, "x", "y", 1, 7),
    make_payment_at(5, "b", "a", 2, 0, label=1, receiver_location="south"),
    make_payment_at(6, "a", "b", 2, 0),
    make_payment_at(7, "x", "x", 2, 1),
    make_payment_at(8, None, "a", 2, 2, label=1),
    make_payment_at(9, "c", "d", 4, 0),
    make_payment_at(10, "y", "z", 4, 1),
]
CASE_ENTRIES = [(1, "a"), (1, "a"), (1, None), (2, "x"), (2, "y"), (2, "X")]
ALERTS = [(2, 1), (2, 1), (4, 1), (7, 1), (8, 1), (9, 0), (99, 1)]


def test_large_component_pagination_and_hub_removal(spark, tmp_path):
    members = [f"m{i:04}" for i in range(1200)]
    edges = [("hub", member) for member in members] + [
        ("m0000", member) for member in members[1:50]
    ]
    data_dir = write_tables(
        tmp_path,
        payments=[make_payment(txn_id, *edge) for txn_id, edge in enumerate(edges)],
    )
    assert collect_sorted_tuples(networks.component_members(spark, data_dir)) == [
        ("hub", 1, 1000, ",".join(["hub", *members[:999]])),
        ("hub", 2, 201, ",".join(members[999:])),
    ]
    # m0000 has exactly 50 counterparties, so it does not exceed the hub threshold.
    assert collect_sorted_tuples(
        investigation.components_without_hubs(spark, data_dir)
    ) == [
        ("hub", True, "hub", "hub", 1),
        *((member, False, "hub", "m0000", 50) for member in members[:50]),
        *((member, False, "hub", member, 1) for member in members[50:]),
    ]


def test_nearest_flagged_traverses_long_path_over_partitioned_edges(spark, tiny_tasks):
    chain = [
        make_payment(step, f"c{step}", f"c{step + 1}", label=int(step == 0))
        for step in range(9)
    ]
    disconnected = [make_payment(100 + i, f"p{i}", f"q{i}") for i in range(100)]
    reachable_df = find_nearest_flagged(make_df(spark, chain + disconnected)).filter(
        "hops > 0"
    )
    assert collect_sorted_tuples(reachable_df) == [
        (f"c{step}", step - 1, "c1") for step in range(2, 10)
    ]


def test_sparse_months_add_minimal_bisection_depth_to_dense_months(spark):
    dense = [(month, 100_000) for month in range(10)]
    sparse = [(month, 1) for month in range(10, 110)]
    dense_paths = dict(monthly.bisect_months(dense))
    combined_paths = dict(monthly.bisect_months(dense + sparse))
    assert (
        sum(len(combined_paths[month]) for month in dense_paths)
        <= sum(map(len, dense_paths.values())) + 1
    )

    chain = [
        make_payment(year, str(year), str(year + 1), txn_date=f"{year}-1-1")
        for year in range(2030, 2040)
    ]
    growth = collect_sorted_tuples(
        monthly.compute_monthly_growth(make_df(spark, chain))
    )
    assert growth == [
        (date(2030 + years, 1, 1), years + 2, 1, years + 2, 0) for years in range(10)
    ]


def test_input_drift_between_train_and_holdout(spark):
    rows = [(True, 1.0, "wire")] * 3 + [
        (True, 8.0, "wire"),
        (False, 1.2, "wire"),
        (False, 9.0, "cash"),
    ]
    features_df = create_small_dataframe(
        spark, rows, "is_train boolean, amount double, kind string"
    )
    amount_drift, kind_drift = collect_sorted_tuples(
        input_drift(features_df, FeatureSet("two", ("amount",), ("kind",)))
    )
    assert amount_drift == pytest.approx(
        ("amount", 2, 1 / 4, math.log(7 / 6) / 8 + math.log(2) * 3 / 8)
    )
    assert kind_drift == pytest.approx(
        ("kind", 2, 1 / 2, math.log(3 / 2) * 3 / 8 + math.log(6) * 5 / 8)
    )


def test_alert_budget_does_not_split_tied_scores(spark):
    rows = [(9.0, 1), (8.0, 0), (7.0, 1), (7.0, 0)] + [(0.0, 0)] * 296
    scores_df = create_small_dataframe(
        spark, [("m", *row) for row in rows], "monitor string, score double, label int"
    )
    assert collect_sorted_tuples(compute_precision_summary(scores_df, ["monitor"])) == [
        ("m", (1 / 1 + 2 / 4) / 2, 8.0, 2, 1)
    ]
