"""Expressions over sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    strides = lit([2**power for power in reversed(range(max_length.bit_length()))])

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), search_step)
