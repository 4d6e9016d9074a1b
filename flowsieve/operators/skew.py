"""Salted joins for skewed data, where one key, such as a collection account, dominates a table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowsieve.session import shuffle_partitions, small_table_threshold, task_count

# A key is hot if its rows would fill more than 1 / _PARTS_PER_PARTITION of a shuffle partition.
_PARTS_PER_PARTITION = 4

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_OCCURRENCES = 100

Key = str | Sequence[str]


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_sql(key: Key) -> str:
    """Return SQL that hashes the key, cast to string so equal numbers of different widths hash the same."""
    return f"xxhash64({', '.join(f'string(`{name}`)' for name in _key_columns(key))})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too frequent for one task, grouped by the number of tasks they need."""

    by_task_count: dict[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.by_task_count)

    def tasks_for(self, key: Key) -> Column:
        """Return the number of tasks to distribute each row's key across."""
        num_tasks = lit(1)
        for count, key_hashes in self.by_task_count.items():
            is_match = expr(
                f"{_key_hash_sql(key)} IN ({', '.join(map(str, key_hashes))})"
            )
            num_tasks = when(is_match, count).otherwise(num_tasks)
        return num_tasks

    def is_hot(self, key: Key) -> Column:
        return self.tasks_for(key) > 1

    def spread(
        self, df: DataFrame, key: Key, spread_by: Key, salt_col: str
    ) -> DataFrame:
        """Assign each row one of its key's salts. The salt is a hash, so it is stable across task retries."""
        return df.withColumn(
            salt_col,
            pmod(xxhash64(*_key_columns(spread_by)), self.tasks_for(key)).cast("int"),
        )

    def copy(self, df: DataFrame, key: Key, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self.tasks_for(key) - 1))
        )


NO_HOT_KEYS = HotKeys({})


def find_hot_keys(df: DataFrame, *keys: Key, at_most: float = math.inf) -> HotKeys:
    """Estimate which values of the given keys are hot, including null, in a single scan of their columns.

    The threshold depends on the rows per shuffle partition, so the number of hot keys and their replicas is at most
    a small multiple of the partition count, regardless of table size.

    The estimate only affects partitioning, never results. The scan is skipped if ``at_most``, the
    caller's upper bound on the row count, is within the small table threshold.
    """
    spark = df.sparkSession
    if at_most <= small_table_threshold(spark):
        return NO_HOT_KEYS
    fraction = min(1.0, _SAMPLED_OCCURRENCES / small_table_threshold(spark))
    max_hot_keys = _PARTS_PER_PARTITION * shuffle_partitions(spark) * len(keys)
    # The rollup's grand total sorts first. Fewer than ``max_hot_keys`` keys can each exceed 1 / max_hot_keys of it.
    top_counts = (
        df.sample(fraction, seed=0)
        .selectExpr(
            f"explode(array({', '.join(map(_key_hash_sql, keys))})) AS fingerprint"
        )
        .rollup("fingerprint")
        .count()
        .filter(F.col("count") > small_table_threshold(spark) * fraction)
        .orderBy(desc("count"), "fingerprint")
        .take(max_hot_keys)
    )
    by_task_count = defaultdict(list)
    for key_hash, count in top_counts[1:]:
        num_tasks = count / max(
            small_table_threshold(spark) * fraction,
            top_counts[0]["count"] / max_hot_keys,
        )
        if num_tasks > 1:
            by_task_count[2 ** math.ceil(math.log2(num_tasks))].append(key_hash)
    return HotKeys(dict(by_task_count))


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Key,
    spread_by: Key,
    how: str = "inner",
    hot: HotKeys | None = None,
    dimension_rows: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute their fact rows across tasks.

    ``spread_by`` names columns that vary among fact rows with the same join key. Only dimension rows with hot
    keys are replicated. Unless ``hot`` is given, ``facts`` is scanned twice, so it should be materialized.

    If ``dimension_rows`` is given, a large dimension is repartitioned to fit in memory for a shuffle hash join.
    The fact rows are then streamed without a sort, so they never spill.
    """
    hot = find_hot_keys(facts, on) if hot is None else hot
    if not hot:
        return _join(facts, dimension, _key_columns(on), how, dimension_rows)
    salted = hot.spread(facts, on, spread_by, "_salt")
    replicated = hot.copy(dimension, on, "_salt")
    return _join(
        salted, replicated, [*_key_columns(on), "_salt"], how, dimension_rows
    ).drop("_salt")


def _join(
    facts: DataFrame, dimension: DataFrame, on: list[str], how: str, dimension_rows: int
) -> DataFrame:
    if dimension_rows and dimension_rows > small_table_threshold(facts.sparkSession):
        num_tasks = task_count(facts.sparkSession, dimension_rows)
        facts = facts.repartition(num_tasks, *on)
        dimension = dimension.repartition(num_tasks, *on).hint("shuffle_hash")
    return facts.join(dimension, on, how)


def lookup_ends(
    facts: DataFrame,
    accounts: DataFrame,
    ends: tuple[str, str] = ("src", "dst"),
    spread_by: Key | None = None,
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
    account_rows: int = 0,
) -> DataFrame:
    """Join a table that is unique on ``account`` and the ``also_on`` columns to both endpoints of each fact row.

    Its other columns are added once per endpoint with a prefix, e.g. ``src_degree`` and ``dst_degree``. Pass
    ``spread_by`` explicitly if ``facts`` can contain duplicate account pairs.
    """
    hot = (
        find_hot_keys(facts, *([endpoint, *also_on] for endpoint in ends))
        if hot is None
        else hot
    )
    value_cols = accounts.drop("account", *also_on).columns
    for endpoint in ends:
        renamed = accounts.withColumnsRenamed(
            {"account": endpoint} | {col: f"{endpoint}_{col}" for col in value_cols}
        )
        facts = lookup(
            facts,
            renamed,
            [endpoint, *also_on],
            spread_by or ends,
            how,
            hot,
            account_rows,
        )
    return facts


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    spread_by: tuple[Key, Key],
    left_hot_keys: HotKeys,
) -> DataFrame:
    """Run a salted inner join that handles hot keys on either or both sides."""
    right_hot_keys = find_hot_keys(right, on)
    left = right_hot_keys.copy(
        left_hot_keys.spread(left, on, spread_by[0], "_left"), on, "_right"
    )
    right = left_hot_keys.copy(
        right_hot_keys.spread(right, on, spread_by[1], "_right"), on, "_left"
    )
    return left.join(right, [*_key_columns(on), "_left", "_right"]).drop(
        "_left", "_right"
    )
