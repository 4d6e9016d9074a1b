"""Exact chronological splits, computed without a global sort.

Payments are ordered by timestamp, with invalid timestamps first, and then by ``txn_id``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from flowsieve.arguments import InputError
from flowsieve.functions.common import quoted_columns, evaluate_once
from flowsieve.functions.times import SECONDS_PER_DAY, event_epoch, is_time_of_day
from flowsieve.operators.edges import linked_payments
from flowsieve.operators.ordering import with_row_number
from flowsieve.session import map_concurrently, small_table_threshold

TRAIN_FRACTION = Fraction(4, 5)

# Sentinel that sorts before any timestamp with a four-digit year.
_INVALID_EPOCH = -(10**12)


def with_event_epoch(payments: DataFrame) -> DataFrame:
    return payments.withColumn("event_epoch", evaluate_once(event_epoch()))


def filter_timed_links(payments: DataFrame) -> DataFrame:
    """Return payments with both accounts and a valid timestamp, which is added as ``event_epoch``."""
    return with_event_epoch(linked_payments(payments)).filter(
        col("event_epoch").isNotNull()
    )


def _sort_epoch_expr() -> Column:
    return coalesce("event_epoch", lit(_INVALID_EPOCH))


def _lenient_day_expr() -> Column:
    """Return the epoch day via a cheap cast. It is correct for valid timestamps and often avoids strict parsing."""
    return unix_date(col("txn_date").try_cast("date"))


@dataclass(frozen=True)
class SplitPoint:
    """A chronological boundary after the first ``rows`` payments; the last has sort key ``(moment, txn_id)``."""

    rows: int
    total_rows: int
    moment: int = _INVALID_EPOCH - 1
    txn_id: int = 0

    def is_before(self) -> Column:
        """Return whether a payment is among the first ``rows`` payments. Requires ``event_epoch``."""
        return (_sort_epoch_expr() < self.moment) | (
            (_sort_epoch_expr() == self.moment) & (col("txn_id") <= self.txn_id)
        )

    def with_epoch_from_here(self, payments: DataFrame) -> DataFrame:
        """Add ``event_epoch``, left null on earlier days to skip parsing. Valid for this and later split points."""
        is_earlier_day = _lenient_day_expr() < self.moment // SECONDS_PER_DAY
        return payments.withColumn(
            "event_epoch", evaluate_once(when(~is_earlier_day, event_epoch()))
        )

    def without_earlier_days(self, payments: DataFrame) -> DataFrame:
        """Filter out payments that precede the split by date alone, before processing their other columns."""
        if self.moment <= _INVALID_EPOCH:
            return payments
        return payments.filter(_lenient_day_expr() >= self.moment // SECONDS_PER_DAY)


def find_split_points(
    payments: DataFrame, fractions: Sequence[Fraction | float]
) -> list[SplitPoint]:
    """Return the split point after ``floor(fraction * N)`` payments for each fraction.

    Daily row counts, whose number is bounded by the calendar, locate the day of each split. Only that day is ranked.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise InputError(f"fractions must lie between 0 and 1, unlike {fractions}")
    daily_counts = sorted(_count_rows_per_day(payments).collect())
    total_rows = sum(count for _, count in daily_counts)

    def find_split(fraction: Fraction | float) -> SplitPoint:
        target_rows = position = math.floor(Fraction(str(fraction)) * total_rows)
        for day, count in daily_counts:
            if 0 < position <= count:
                return SplitPoint(
                    target_rows,
                    total_rows,
                    *_get_key_at_position(
                        _get_keys_for_day(payments, day), count, position
                    ),
                )
            position -= count
        return SplitPoint(0, total_rows)

    return map_concurrently(payments.sparkSession, find_split, fractions)


def _count_rows_per_day(payments: DataFrame) -> DataFrame:
    """Count payments per day. A valid time never changes the day, so each distinct date is parsed only once."""
    midnight = when(is_time_of_day(), "00:00:00").alias("txn_time")
    return (
        _with_day(payments.groupBy("txn_date", midnight).count(), "count")
        .groupBy("day")
        .sum("count")
    )


def _with_day(df: DataFrame, extra_col: str) -> DataFrame:
    epoch_df = with_event_epoch(df).select(
        _sort_epoch_expr().alias("moment"), extra_col
    )
    return epoch_df.withColumn("day", floor(col("moment") / SECONDS_PER_DAY))


def _get_keys_for_day(payments: DataFrame, day: int) -> DataFrame:
    if day != _INVALID_EPOCH // SECONDS_PER_DAY:
        payments = payments.filter(_lenient_day_expr() == day)
    return _with_day(payments, "txn_id").filter(col("day") == day).drop("day")


def _get_key_at_position(keys: DataFrame, row_count: int, position: int) -> Row:
    if row_count <= small_table_threshold(keys.sparkSession):
        return keys.orderBy(*keys.columns).offset(position - 1).first()
    ranked = with_row_number(keys, "position", keys.columns)
    return ranked.filter(col("position") == position).drop("position").collect()[0]


def split_point(
    payments: DataFrame, fraction: Fraction | float = TRAIN_FRACTION
) -> SplitPoint:
    """Return the split point at the end of the training period."""
    return find_split_points(payments, [fraction])[0]


def time_split(payments: DataFrame, split: SplitPoint) -> DataFrame:
    """Add ``event_epoch`` and ``is_train`` without dropping any rows."""
    return with_event_epoch(payments).withColumn("is_train", split.is_before())


def filter_payments_between(
    payments: DataFrame, start: SplitPoint | None, end: SplitPoint | None
) -> DataFrame:
    """Return payments after ``start`` and up to ``end``. Either, but not both, may be None for an open bound."""
    after_start = lit(True) if start is None else ~start.is_before()
    up_to_end = lit(True) if end is None else end.is_before()
    return (
        (start or end)
        .with_epoch_from_here(payments)
        .filter(after_start & up_to_end)
        .drop("event_epoch")
    )


def distinct_holdout(payments: DataFrame, split: SplitPoint) -> DataFrame:
    """Deduplicate payments after the split, ignoring ``txn_id``, and drop any that also occur before it.

    Each keeps its lowest ``txn_id`` and gains a ``copy_count``. Duplicates share a timestamp, so only
    training rows in the same second as the split point need to be compared.
    """
    return (
        split.with_epoch_from_here(split.without_earlier_days(payments))
        .filter(_sort_epoch_expr() >= split.moment)
        .groupBy(*quoted_columns(payments.drop("txn_id")))
        .agg(
            F.min("txn_id").alias("txn_id"),
            F.count("*").alias("copy_count"),
            F.max(split.is_before()).alias("_seen"),
        )
        .filter(~col("_seen"))
        .select(*quoted_columns(payments), "copy_count")
    )


def approximate_split_points(
    payments: DataFrame, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate percentiles of the valid timestamps, with relative rank error up to ``1 / accuracy``."""
    split_epochs = percentile_approx(
        "event_epoch", [percent / 100 for percent in percents], accuracy
    )
    return (
        with_event_epoch(payments)
        .agg(
            F.count("event_epoch").alias("timed_rows"), split_epochs.alias("cut_epoch")
        )
        .withColumn("train_percent", lit(list(percents)))
        .select(inline(arrays_zip("train_percent", "cut_epoch")), "timed_rows")
        .select("train_percent", "timed_rows", "cut_epoch")
    )
