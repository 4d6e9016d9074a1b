"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss.

Each application writes under its own folder, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's ``spark.checkpoint.dir``. Only local sessions fall back to the local temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )


@cache
def _allocate_scratch_folder(spark: SparkSession, root: str) -> str:
    folder = f"{root}/flowsieve-{uuid.uuid4().hex}"
    Folder(spark, folder).create_temporary()
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused scratch path on shared storage."""
    return f"{_scope_folder.get() or _allocate_scratch_folder(spark, checkpoint_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the ``with`` block on exit. Intended for long-running jobs."""
    folder = scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Folder(spark, folder).remove()


def checkpoint(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage. Unlike an RDD checkpoint, Parquet supports cheap counts and column
    pruning, and gives the optimizer accurate size statistics.
    """
    reader = reader or rows.sparkSession
    return _write_checkpoint(rows, scratch_folder(reader), reader)


def checkpoint_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build`` and delete all other scratch data that it created."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _write_checkpoint(build(), folder, spark)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing the given checkpointed DataFrames. Other DataFrames are ignored."""
    for df in dfs:
        if df in _checkpoint_folders:
            Folder(df.sparkSession, _checkpoint_folders.pop(df)).remove()


def _write_checkpoint(rows: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(folder)
    checkpointed_df = reader.read.schema(rows.schema).parquet(folder)
    _checkpoint_folders[checkpointed_df] = folder
    return checkpointed_df


def checkpoint_preserving_layout(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the partitioning and the row order within each partition."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _allocate_scratch_folder(spark, checkpoint_root(spark))
        )
    return rows.checkpoint()
