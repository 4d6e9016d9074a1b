"""Streaming source for the payment feed, with exactly-once micro-batch processing.

Payments may be redelivered or arrive months late, so there is no watermark and late data is never dropped.
State, such as the IDs seen so far, therefore grows without bound and is kept on disk in RocksDB.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from flowsieve.schema import FEED_SCHEMA, require_schema
from flowsieve.sources.scratch import checkpoint, scratch_scope

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per-type sentinels that Spark substitutes for a column missing from a file. Null would look like valid data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-7305816422907413851L",
    "int": "-1730581642",
    "double": "-7.305816422907413E301",
    "string": "'absent column 7305816422907413851'",
    "timestamp": "TIMESTAMP '9730-05-08 16:42:29.074138Z'",
}

# Streams that start concurrently must not see each other's temporary session settings.
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a Parquet file or a directory of incoming Parquet files.

    A job processes the available files and exits, unless ``poll_seconds`` is set to keep polling.
    """

    path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with all source columns, raising on missing or mistyped columns.

        If a later file lacks a column that the job reads, the stream fails before any of that batch is written.
        """
        reader = spark.readStream.schema(
            _with_sentinel_defaults(self._checked_schema(spark))
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source rejects a single-file path, but accepts a glob that matches only that path.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        stream_df = reader.parquet(f"{parent}{slash}{{{name}}}")
        return stream_df.withColumns(
            {field.name: _require_column(field) for field in FEED_SCHEMA}
        )

    def _checked_schema(self, spark: SparkSession) -> StructType:
        while True:
            try:
                return require_schema(
                    spark.read.parquet(self.path), FEED_SCHEMA, self.path
                ).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
            if not self.poll_seconds:
                return FEED_SCHEMA
            time.sleep(self.poll_seconds)

    def process(
        self,
        stream: DataFrame,
        output: str,
        job: str,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and a batch name that is unique across streams.

        Each ``job`` has its own checkpoint location under ``output``, so several jobs can share that path.
        After a restart the last batch is replayed under the same name, so writes keyed by that name are
        idempotent. The batch is materialized first, so the handler can read it repeatedly and use
        adaptive query execution, which is disabled in a stateful stream's own session.
        """
        spark = stream.sparkSession
        query_id_future = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                handler(
                    checkpoint(batch_df, reader=spark),
                    f"{query_id_future.result()}-batch-{batch_id}",
                )

        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with _stream_start_lock, _state_store_defaults(spark):
            query = writer.start(checkpointLocation=f"{output}/progress/{job}")
        query_id_future.set_result(query.id)
        query.awaitTermination()


def _with_sentinel_defaults(schema: StructType) -> StructType:
    defaults = {
        field.name: {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        }
        for field in FEED_SCHEMA
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=defaults.get(field.name))
            for field in schema
        ]
    )


def _require_column(field: StructField) -> Column:
    value = col(field.name)
    sentinel = expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
    error_message = concat(
        col("_metadata.file_path"), lit(f": {field.name} is missing")
    )
    return when(value == sentinel, raise_error(error_message)).otherwise(value)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a starting stream inherits them."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
