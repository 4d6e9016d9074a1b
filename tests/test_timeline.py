import bisect
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, raise_error, unix_seconds, when

from flowsieve.functions.times import event_epoch, event_timestamp
from flowsieve.operators import timeline
from flowsieve.operators.timeline import (
    distinct_holdout,
    split_point,
    find_split_points,
    time_split,
)
from flowsieve.plans import intake, model_inputs
from tests.support import make_df, make_payment, collect_sorted_tuples


def to_epoch_seconds(*fields):
    return int(datetime(*fields, tzinfo=UTC).timestamp())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_parsing(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    valid_cases = {
        ("2024-03-10", "02:30:00"): to_epoch_seconds(2024, 3, 10, 2, 30),
        ("2024-3-7", "9:5:0"): to_epoch_seconds(2024, 3, 7, 9, 5),
        ("2024-02-29", "23:59:59"): to_epoch_seconds(2024, 2, 29, 23, 59, 59),
        ("1582-10-10", "0:0:0"): to_epoch_seconds(1582, 10, 10),
    }
    subsecond_cases = {("1969-12-31", "23:59:59.999"): -1}
    bad_dates = [
        None,
        "",
        "2023-02-29",
        "0000-01-01",
        "24-03-07",
        "2024-03",
        " 2024-3-7",
        "2024-3-7\n",
        "٢٠٢٤-3-7",
    ]
    bad_times = [
        None,
        "",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "08:42",
        "10:00:00.",
        "10:00:00Z",
        "010:00:00",
    ]
    invalid_cases = [(date, "09:00:00") for date in bad_dates] + [
        ("2024-03-07", time) for time in bad_times
    ]

    raw_df = spark.createDataFrame(
        [*valid_cases, *subsecond_cases, *invalid_cases],
        "txn_date string, txn_time string",
    )
    parsed = raw_df.select(
        "*", event_epoch(), unix_seconds(event_timestamp())
    ).collect()
    assert {
        row[:2]: row[2] for row in parsed
    } == valid_cases | subsecond_cases | dict.fromkeys(invalid_cases)
    assert {row[:2]: row[3] for row in parsed} == valid_cases | dict.fromkeys(
        [*subsecond_cases, *invalid_cases]
    )


@pytest.mark.parametrize("time", ["09:00:00", "unreadable"])
def test_split_breaks_timestamp_ties_by_txn_id(spark, tiny_tasks, time):
    payments = make_df(
        spark,
        (
            make_payment(txn_id, "a", "b", txn_time=time)
            for txn_id in range(60, -41, -1)
        ),
    )
    splits = find_split_points(payments, [0, 0.29, 0.8, 1])
    assert [(split.rows, split.total_rows) for split in splits] == [
        (0, 101),
        (29, 101),
        (80, 101),
        (101, 101),
    ]
    for split in splits:
        train_df = time_split(payments, split).filter("is_train")
        assert collect_sorted_tuples(train_df, "txn_id") == [
            (txn_id,) for txn_id in range(-40, split.rows - 40)
        ]


def test_split_point_avoids_floating_point_error(spark):
    assert (
        split_point(
            make_df(spark, (make_payment(txn_id, "a", "b") for txn_id in range(100))),
            0.29,
        ).rows
        == 29
    )


def test_split_point_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_point(make_df(spark, []), 80)


def test_holdout_is_deduplicated_and_excludes_training_duplicates(spark):
    early = [
        make_payment(9, "x", "y", txn_time="99:00:00"),
        make_payment(8, "x", "y", txn_date="2024-01-01"),
    ]
    spanning_split = [
        make_payment(1, "a", None, amount=float("nan")),
        make_payment(2, "a", None, amount=float("nan")),
    ]
    later = [
        make_payment(3, "a", "b"),
        make_payment(4, "a", "b"),
        make_payment(5, "a", "b", txn_time="9:00:00"),
    ]
    payments = make_df(spark, early + spanning_split + later)
    assert collect_sorted_tuples(
        distinct_holdout(payments, split_point(payments, 0.5)), "txn_id", "copy_count"
    ) == [(3, 2), (5, 1)]


def test_approx_split_points_are_within_rank_tolerance(spark, shared_data, empty_data):
    times = [
        time
        for (time,) in collect_sorted_tuples(
            intake.payment_event_times(spark, shared_data), "event_epoch"
        )
        if time
    ]
    splits = collect_sorted_tuples(model_inputs.approx_split_point(spark, shared_data))
    assert [split[:2] for split in splits] == [
        (percent, len(times)) for percent in (20, 40, 60, 80)
    ]
    for percent, row_count, cutoff in splits:
        assert cutoff in times
        lower_rank = bisect.bisect_left(times, cutoff)
        upper_rank = bisect.bisect_right(times, cutoff)
        assert (
            lower_rank / row_count - 0.001
            <= percent / 100
            <= upper_rank / row_count + 0.001
        )
    assert model_inputs.approx_split_point(spark, empty_data).isEmpty()


def test_split_point_computes_epochs_only_for_split_date(spark, monkeypatch):
    times = [
        ("2024-3-3", "7:7:7"),
        ("2024-03-02", "9:0:1"),
        ("2024-3-2", "9:0:0"),
        ("2024-03-01", "7:7:7"),
    ]
    times += [
        ("2024-03-03", "24:00:00"),
        ("2024-02-30", "8:0:0"),
        ("2024-03-02", None),
        (None, "8:0:0"),
    ]
    payments = make_df(
        spark,
        (
            make_payment(n, "a", "b", txn_date=day, txn_time=time)
            for n, (day, time) in enumerate(times)
        ),
    )
    fail_on_other_dates = when(
        col("txn_time") == "7:7:7", raise_error("a time of another day was read")
    )
    monkeypatch.setattr(
        timeline, "event_epoch", lambda: fail_on_other_dates.otherwise(event_epoch())
    )
    assert split_point(payments) == timeline.SplitPoint(
        6, 8, to_epoch_seconds(2024, 3, 2, 9), 2
    )


@pytest.mark.parametrize(
    ("fraction", "compared", "held_out"),
    [
        (0.75, [4, 5, 6, 7], [6, 7]),
        (0.125, range(8), range(1, 8)),
        (0, range(8), range(8)),
    ],
)
def test_holdout_skips_dates_before_split(
    spark, monkeypatch, fraction, compared, held_out
):
    days = [
        None,
        "2024-02-30",
        "1969-12-30",
        "1969-12-30",
        "1969-12-31",
        "1969-12-31",
        "1969-12-31",
        "2024-3-2",
    ]
    payments = make_df(
        spark,
        (
            make_payment(n, "a", "b", txn_date=day, amount=float(n))
            for n, day in enumerate(days)
        ),
    )
    captured_ids = []
    original_with_epoch = timeline.SplitPoint.with_epoch_from_here

    def spy_with_epoch(split, df):
        captured_ids.extend(collect_sorted_tuples(df, "txn_id"))
        return original_with_epoch(split, df)

    monkeypatch.setattr(timeline.SplitPoint, "with_epoch_from_here", spy_with_epoch)
    assert collect_sorted_tuples(
        distinct_holdout(payments, split_point(payments, fraction)), "txn_id"
    ) == [(n,) for n in held_out]
    assert captured_ids == [(n,) for n in compared]
