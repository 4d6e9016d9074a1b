"""Parquet tables partitioned by key hash, so that key lookups scan only the matching buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from flowsieve.session import rows_per_task

BUCKET_COLUMN = "_bucket"


def bucket_count(materialized_df: DataFrame) -> int:
    """Return the number of buckets needed for each to hold about ``rows_per_task`` rows."""
    return math.ceil(
        materialized_df.count() / rows_per_task(materialized_df.sparkSession)
    )


def write_bucketed(
    df: DataFrame, folder: str, key_columns: Sequence[str], num_buckets: int
) -> None:
    """Write Parquet partitioned by hash bucket. Rebalancing splits a hot key's bucket across tasks."""
    df.withColumn(BUCKET_COLUMN, _bucket_expr(key_columns, num_buckets)).hint(
        "rebalance", BUCKET_COLUMN
    ).write.partitionBy(BUCKET_COLUMN).parquet(folder)


def prune_buckets(
    bucketed_df: DataFrame, keys_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Filter to the buckets that the given keys hash to. ``keys_df`` must contain only the key columns."""
    bucket_ids = keys_df.agg(
        collect_set(_bucket_expr(keys_df.columns, num_buckets))
    ).first()[0]
    return bucketed_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids or [-1]))})"
    )


def _bucket_expr(key_columns: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key_columns), lit(num_buckets)).cast("int")
