"""Feature drift between a model's training data and the data it scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    ln,
    log2,
    signum,
    try_divide,
)

from flowsieve.models.encoding import FeatureSet


def _magnitude_bucket(col_name: str) -> Column:
    """Bucket by sign and nearest power of two. This needs no pass over the data and suits long-tailed distributions."""
    return concat_ws(
        " ", signum(col_name).cast("int"), floor(log2(F.abs(col_name)) + 0.5)
    )


def input_drift(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Compare each feature's distribution across the ``is_train`` splits. Metrics are null if either is empty.

    ``shifted_share`` is the total variation distance: the fraction of rows that would have to change bin for the
    distributions to match. ``stability_index`` is the population stability index, with 0.5 added to every count.
    """
    split_sizes = dict(df.groupBy("is_train").count().collect())

    def get_proportions(smoothing: float) -> list[Column]:
        counts = {True: col("train_rows"), False: col("test_rows")}
        return [
            try_divide(count + smoothing, lit(split_sizes.get(is_train, 0)))
            for is_train, count in counts.items()
        ]

    (train_share, test_share), (smoothed_train, smoothed_test) = get_proportions(
        0.0
    ), get_proportions(0.5)
    return (
        df.withColumns({name: _magnitude_bucket(name) for name in features.numeric})
        .unpivot("is_train", list(features.columns), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            count_if("is_train").alias("train_rows"),
            count_if(~col("is_train")).alias("test_rows"),
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("bin_count"),
            (F.sum(F.abs(test_share - train_share)) / 2).alias("shifted_share"),
            F.sum(
                (smoothed_test - smoothed_train) * ln(smoothed_test / smoothed_train)
            ).alias("stability_index"),
        )
    )
