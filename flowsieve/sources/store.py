"""Versioned, crash-safe output tables.

Nothing is overwritten or deleted. Each write goes to a new numbered directory under the output path and
becomes visible only once its commit marker exists, so readers see either the old state or the new one::

    edges/00000001-full/                      full snapshot
    edges/00000002-upsert.src.dst-batch-0/    upsert keyed on src and dst
    edges/00000003-upsert.src.dst-batch-1/    no commit marker: interrupted write, ignored
    edges/00000004-upsert.src.dst-batch-1/
    edges/00000005-upsert.src.dst~2~16/       compaction of versions 2 onward, with 16 buckets
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from flowsieve.functions.common import quoted_columns
from flowsieve.sources.buckets import (
    BUCKET_COLUMN,
    bucket_count,
    prune_buckets,
    write_bucketed,
)
from flowsieve.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"

# A version is compacted with the later ones once their total size is this many times its own. This keeps
# both the number of rewrites per row and the number of directories per read logarithmic.
MERGE_RATIO = 3

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|append|upsert(?:\.\w+)+)(?:-(?P<batch>[\w.-]+)|~(?P<since>\d+)~(?P<buckets>\d+))?"
)


class Version(NamedTuple):
    """A version directory covering the writes from ``since`` through ``number``."""

    name: str
    number: int
    kind: str
    since: int
    buckets: int

    @classmethod
    def of(cls, match: re.Match) -> Version:
        since = 0 if match["kind"] == "full" else int(match["since"] or match["number"])
        return cls(
            match.string,
            int(match["number"]),
            match["kind"],
            since,
            int(match["buckets"] or 1),
        )


class VersionLog:
    """The version directories of one output. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._folder = Folder(spark, path)

    def _attempts(self, suffix: str = "") -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            self._folder.names("[0-9]" * 8 + "-*" + suffix),
        )
        return [Version.of(match) for match in matches if match]

    def _is_committed(self, version: Version) -> bool:
        return self._folder.contains(f"{version.name}/{COMMIT_MARKER}")

    def exists(self) -> bool:
        return any(map(self._is_committed, self._attempts()))

    def has_batch(self, batch_name: str) -> bool:
        batch_versions = (
            v
            for v in self._attempts(f"-{batch_name}")
            if v.name[9:] == f"{v.kind}-{batch_name}"
        )
        return any(map(self._is_committed, batch_versions))

    def current(self) -> list[Version]:
        """Return the committed versions that make up the current snapshot, oldest first."""
        newest_first: list[Version] = []
        for version in reversed(self._attempts()):
            is_superseded = newest_first and version.number >= newest_first[-1].since
            if not is_superseded and self._is_committed(version):
                newest_first.append(version)
        if not newest_first:
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        return newest_first[::-1]

    def folder(self, version: Version) -> str:
        return f"{self._path}/{version.name}"

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        return self.folder(self.current()[-1])

    @contextmanager
    def publish(
        self, kind: str = "full", batch_name: str | None = None
    ) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        number = 1 + max((version.number for version in self._attempts()), default=0)
        name = "-".join(filter(None, [f"{number:08d}", kind, batch_name]))
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} needs key columns and a batch name made of letters, digits and '_'"
            )
        yield f"{self._path}/{name}"
        self._folder.touch(f"{name}/{COMMIT_MARKER}")


class StoredTable:
    """A versioned Parquet table that supports full replacement and either appends or, given a key, upserts.

    Writes with a ``batch_name`` are idempotent. Small writes are compacted as they accumulate.
    A large keyed table is bucketed by its key the first time ``matching`` requires it.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self._key = list(key)
        self._opened: dict[Version, DataFrame] = {}
        self._small: set[Version] = set()

    def exists(self) -> bool:
        return self._versions.exists()

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        return _merge_versions(self._versions.current(), self._open)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``df``, with bucket pruning. ``df`` must be materialized."""
        keys_df = df.select(*self._key)

        def read_matching_rows(version: Version) -> DataFrame:
            version_df = self._open(version)
            pruned_df = (
                version_df
                if version.buckets == 1
                else prune_buckets(version_df, keys_df, version.buckets)
            )
            return pruned_df.join(keys_df.distinct(), self._key, "left_semi").select(
                *quoted_columns(version_df)
            )

        return _merge_versions(self.lay_out(), read_matching_rows)

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a full snapshot and return a DataFrame backed by the written files."""
        with self._versions.publish() as version_path:
            df.write.parquet(version_path)
        return self._spark.read.schema(df.schema).parquet(version_path)

    def replace_laid_out(self, df: DataFrame) -> DataFrame:
        """Combine ``replace`` and ``lay_out`` in a single write. ``df`` must be materialized."""
        num_buckets = bucket_count(df)
        if num_buckets <= 1:
            return self.replace(df)
        with self._versions.publish(f"full~0~{num_buckets}") as version_path:
            write_bucketed(df, version_path, self._key, num_buckets)
        return self.read()

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if it has no committed version."""
        return self.read() if self.exists() else self.replace(build())

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        self._write_once(df, "append", batch_name)

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Insert or replace rows by key. The key must be unique and non-null in ``df``."""
        self._write_once(df, ".".join(["upsert", *self._key]), batch_name)

    def lay_out(self) -> list[Version]:
        """Bucket any large unbucketed version and return the current versions."""
        versions = self._versions.current()
        for i, version in enumerate(versions):
            if version.buckets == 1 and version not in self._small:
                if bucket_count(self._open(version)) > 1:
                    self._merge(versions[i:])
                    return self._versions.current()
                self._small.add(version)
        return versions

    def _open(self, version: Version) -> DataFrame:
        """Return a version's DataFrame. Committed versions are immutable, so their files are listed only once."""
        if version not in self._opened:
            self._opened[version] = self._spark.read.parquet(
                self._versions.folder(version)
            )
        return self._opened[version]

    def _write_once(self, df: DataFrame, kind: str, batch_name: str | None) -> None:
        if batch_name is None or not self._versions.has_batch(batch_name):
            with self._versions.publish(kind, batch_name) as version_path:
                df.write.parquet(version_path)
        versions = self._versions.current()
        sizes = [
            Folder(self._spark, self._versions.folder(version)).size()
            for version in versions
        ]
        compaction_starts = [
            i
            for i, size in enumerate(sizes[:-1])
            if MERGE_RATIO * size <= sum(sizes[i + 1 :])
        ]
        if compaction_starts:
            self._merge(versions[compaction_starts[0] :])

    def _merge(self, versions: list[Version]) -> None:
        """Compact the given versions into one. They must be the most recent versions."""
        merged_df = _merge_versions(versions, self._open)
        all_rows_df = reduce(
            DataFrame.union, (self._open(version).select() for version in versions)
        )
        num_buckets = max(1, bucket_count(all_rows_df)) if self._key else 1
        with self._versions.publish(
            f"{versions[0].kind}~{versions[0].since}~{num_buckets}"
        ) as version_path:
            if num_buckets == 1:
                merged_df.hint("rebalance").write.parquet(version_path)
            else:
                write_bucketed(merged_df, version_path, self._key, num_buckets)
        for version in versions:
            del self._opened[version]
            self._small.discard(version)


def _merge_versions(
    versions: list[Version], read_version: Callable[[Version], DataFrame]
) -> DataFrame:
    base_df, *delta_dfs = (
        read_version(version).drop(BUCKET_COLUMN) for version in versions
    )
    _, *key = versions[-1].kind.split(".")
    return (
        _apply_upserts(base_df, delta_dfs, key)
        if key and delta_dfs
        else _union_by_name([base_df, *delta_dfs])
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _apply_upserts(
    base_df: DataFrame, upsert_dfs: list[DataFrame], key: list[str]
) -> DataFrame:
    """Apply the upserts to ``base_df``, keeping the latest row for each key."""
    changes_df = upsert_dfs[0]
    if len(upsert_dfs) > 1:
        versioned_df = _union_by_name(
            [df.withColumn("_number", lit(i)) for i, df in enumerate(upsert_dfs)]
        )
        latest_row = max_by(
            struct(*quoted_columns(versioned_df.drop("_number"))), "_number"
        )
        changes_df = (
            versioned_df.groupBy(*key).agg(latest_row.alias("_row")).select("_row.*")
        )
    return _union_by_name(
        [
            base_df.join(changes_df, key, "left_anti").select(*quoted_columns(base_df)),
            changes_df,
        ]
    )


def publish(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``output`` and return a DataFrame backed by the written files."""
    return StoredTable(df.sparkSession, f"{output}/{name}").replace(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table, falling back to plain Parquet."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
