"""Row numbers and running totals for arbitrarily large groups.

A plain window function processes each group in a single task. These operators range-partition the rows instead,
sum each partition independently, and offset the result by the group's total in the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id, struct

from flowsieve.session import shuffle_partitions
from flowsieve.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each name and expression in ``totals``.

    ``order_by`` must have no ties within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {"_group": struct(lit(0), *partition_by), "_slice": spark_partition_id()}
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_group",
            "_slice",
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in totals),
        )
        .dropna(how="all", subset=[f"_{name}" for name in totals])
    )
    local_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned.join(broadcast(offsets), ["_group", "_slice"], "left").select(
        *df.columns,
        *(
            (F.sum(value).over(local_window) + coalesce(f"_{name}", lit(0))).alias(name)
            for name, value in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``."""
    return with_running_totals(df, {output_col: lit(1)}, order_by, partition_by)
