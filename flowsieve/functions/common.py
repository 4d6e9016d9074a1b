"""Column expression helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def quoted_columns(df: DataFrame) -> list[Column]:
    return [quoted_col(name) for name in df.columns]


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def is_binary(value: Column) -> Column:
    """Return true for 0 and 1, and false for anything else, including null."""
    return value.isNotNull() & value.isin(0, 1)


def is_flagged() -> Column:
    """Return whether the row is labelled as laundering. The result is never null."""
    return col("label").eqNullSafe(1)


def has_both_accounts() -> Column:
    return col("sender").isNotNull() & col("receiver").isNotNull()


def rejection_reason() -> Column:
    """Return why a typed payment is rejected, or null if it is valid. An invalid time never causes rejection."""
    return (
        when(~has_both_accounts(), "missing_account")
        .when(~is_finite(col("amount")), "bad_amount")
        .when(~is_binary(col("label")), "bad_label")
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: str) -> Column:
    """Sum a column and keep its name, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0)).alias(column)


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    The optimizer inlines an ordinary expression into every downstream filter that uses it, which multiplies
    the cost of parsing text. It does not inline the output of a generator.
    """
    return explode(array(expr))


def hash_fraction(column: str, salt: str) -> Column:
    """Hash a column to a uniformly distributed number in [0, 1), deterministic for each value and salt."""
    return pmod(xxhash64(column, lit(salt)), lit(2**48)) / 2**48
