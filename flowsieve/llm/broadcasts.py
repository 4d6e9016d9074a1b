"""Broadcast helpers for fixed-size models and for tables whose measured size is within the broadcast threshold."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_BYTES_SETTING = "spark.flowsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Per-row hash table overhead, excluding the row's values.
_ROW_BYTES = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Larger data is shuffled instead, with the same result."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to a materialized DataFrame if its measured size is within the threshold."""
    available_bytes = broadcast_limit(df.sparkSession) - _ROW_BYTES * df.count()
    if available_bytes <= 0:
        return df
    data_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if data_bytes <= available_bytes else df


class BroadcastModel:
    """A broadcast model that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, model: Any) -> None:
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Any:
        payload = self._parcel.value
        if "model" not in payload:
            payload["model"] = pickle.loads(payload.pop("packed"))
        return payload["model"]
