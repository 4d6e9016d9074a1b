"""Walking a graph by joins, one hop at a time and to any depth."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from flowsieve.operators.skew import HotKeys, find_hot_keys, join_many_to_many
from flowsieve.session import small_table_threshold
from flowsieve.sources.buckets import (
    BUCKET_COLUMN,
    bucket_count,
    prune_buckets,
    write_bucketed,
)
from flowsieve.sources.scratch import checkpoint, release_checkpoints, scratch_folder

_COMPACTION_INTERVAL_HOPS = 6


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Has a join shuffle these rows. Repeated accounts compress so well that millions can pass for a small table."""
    return rows.hint("merge")


class Traversal:
    """Walks a stored table of ``src``, ``dst`` edges, which may carry further columns.

    A large table is laid out by ``src`` once, so that a hop reads only the buckets that its frontier is in.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._edges = edges
        self._small = small_table_threshold(edges.sparkSession)
        self._buckets = bucket_count(edges)
        self._folder = scratch_folder(edges.sparkSession)

    @cached_property
    def _bucketed(self) -> DataFrame:
        write_bucketed(self._edges, self._folder, ["src"], self._buckets)
        return self._edges.sparkSession.read.parquet(self._folder)

    @cached_property
    def _busy_senders(self) -> HotKeys:
        return find_hot_keys(self._edges, "src")

    def step(self, frontier: DataFrame, at_most: int) -> DataFrame:
        """Moves each row from its ``account``, which becomes ``src``, along each of that account's edges.

        ``at_most`` bounds the frontier's rows. The long, thin end of a walk is broadcast, and so does
        not shuffle the edges.
        """
        frontier = frontier.withColumnRenamed("account", "src")
        edges = self._edges
        if 0 < at_most < self._buckets:
            edges = prune_buckets(
                self._bucketed, frontier.select("src"), self._buckets
            ).drop(BUCKET_COLUMN)
        if at_most <= self._small:
            moved = edges.join(broadcast(frontier), "src")
        else:
            wide = force_shuffle_join(frontier)
            moved = join_many_to_many(
                edges, wide, "src", ("dst", frontier.columns), self._busy_senders
            )
        return moved.withColumnRenamed("dst", "account")

    def spread_minimum(
        self,
        seeds: DataFrame,
        passed_on: Column,
        where: Column | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """The smallest ``value`` that can arrive at each account from the seeds, for each group in ``by``.

        An edge that meets ``where`` hands on ``passed_on``; both may use the value and the edge's
        columns. A smaller value must never be handed on as a larger one, nor any value as less than itself.
        """
        key = [*by, "account"]

        def smallest(values: DataFrame) -> DataFrame:
            return checkpoint(values.groupBy(*key).agg(F.min("value").alias("value")))

        known = frontier = smallest(seeds)
        size, stored = frontier.count(), [known]
        for hop in itertools.count(1):
            moved = self.step(frontier, size)
            offers = smallest(
                (moved if where is None else moved.filter(where)).withColumn(
                    "value", passed_on
                )
            )
            size = offers.count()
            if not size:
                break
            frontier = self._improvements(offers, size, known, key)
            known = known.unionByName(offers)
            stored += [offers, frontier]
            if hop % _COMPACTION_INTERVAL_HOPS == 0:
                known = smallest(known)
                frontier = checkpoint(frontier)
                release_checkpoints(*stored)
                stored = [known, frontier]
        return known.groupBy(*key).agg(F.min("value").alias("value"))

    def _improvements(
        self, offers: DataFrame, size: int, known: DataFrame, key: list[str]
    ) -> DataFrame:
        """The offers that are smaller than every value known for their key."""
        same_key = [col(f"offer.{name}") == col(f"known.{name}") for name in key]
        no_better = [*same_key, col("known.value") <= col("offer.value")]
        offers = offers.alias("offer")
        known = known.alias("known")
        if size > self._small:
            return checkpoint(offers.join(known, no_better, "left_anti"))
        # A key has at most one known value per hop since the last fold, so these rows are bounded too.
        rivals = known.join(broadcast(offers), no_better, "left_semi")
        return offers.join(broadcast(rivals), key, "left_anti")
