"""Estimate path sums by sampling source accounts, using the same method for components of every size.

The sample is a sequence of *draws* of about ``ErrorTolerance.starts / 8`` sources each. A source is included, with
weight ``period``, in every draw whose index modulo ``period`` equals its ``phase``. The period is a power of two that
decreases as the source represents more accounts. Each draw is therefore an unbiased estimate (Brandes and Pich,
2007), and the mean over as many draws as the longest period is exact. Sampling is deterministic by account name:
row order, partitioning and task size do not affect the estimates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flowsieve.operators.path_search import PathSearch, aggregate_path_sums
from flowsieve.operators.skew import HotKeys, find_hot_keys, lookup
from flowsieve.session import run_concurrently
from flowsieve.sources.scratch import checkpoint, release_checkpoints

# Number of draws in the initial sample, and of tallies (buckets of draws) whose variance estimates the error.
_NUM_TALLIES = 8

# Closeness has converged once its tolerance covers this many standard errors (a 0.1% failure probability).
_CLOSENESS_Z_SCORE = 3.3

# Assumed squared coefficient of variation of the distances to an account.
_DISTANCE_VARIANCE = 0.25

# The maximum of many estimated standard errors is biased upward, so z = 2 suffices. A single estimate needs more.
_ACCOUNT_Z_SCORE = 2
_SUM_Z_SCORE = 4


@dataclass(frozen=True)
class ErrorTolerance:
    """Error bounds to meet with high probability. The sample grows until they are met, up to a full search.

    ``closeness`` is the relative tolerance for closeness. The betweenness tolerance is ``absolute``, plus ``of_own``
    times the account's value, plus ``of_largest`` times the component maximum. ``of_sum`` is the relative tolerance
    for a component's total betweenness. The initial sample has between ``starts`` and twice as many sources, so
    results for smaller components are exact.
    """

    starts: int = 1024
    closeness: float = 0.1
    absolute: float = 0.0
    of_own: float = 0.0
    of_largest: float = 0.25
    of_sum: float = 0.25


def estimate_path_sums(
    edges: DataFrame,
    members: DataFrame,
    hot: HotKeys,
    accuracy: ErrorTolerance,
    with_distances: bool,
    with_shares: bool,
) -> DataFrame:
    """Approximate ``PathSearch.from_all``, also counting paths to an account's ``drains`` in its ``path_share``.

    ``members`` lists the graph's accounts with their component IDs and leaf counts.
    """
    sampler = _SourceSampler(edges, members, hot, accuracy, with_shares)
    jobs = [sampler.distance_sums] * with_distances + [
        sampler.path_shares
    ] * with_shares
    return reduce(
        DataFrame.unionByName, run_concurrently(edges.sparkSession, *jobs)
    ).withColumn("onward", lit(0))


def _times_drawn(first: int, end: int) -> Column:
    """Return a source's total sampling weight over the draws in ``[first, end)``."""
    return expr(
        f"period * (({end} + period - 1 - phase) DIV period - ({first} + period - 1 - phase) DIV period)"
    )


class _SourceSampler:
    def __init__(
        self,
        edges: DataFrame,
        members: DataFrame,
        hot: HotKeys,
        accuracy: ErrorTolerance,
        with_shares: bool,
    ):
        self._hot, self._accuracy = hot, accuracy
        self._large = find_hot_keys(members, "component_id")
        weights = members.groupBy("component_id").agg(
            F.sum(1 + col("feeders")).alias("weight")
        )
        sampling_interval = (
            col("weight") * _NUM_TALLIES / (accuracy.starts * (1.0 + col("feeders")))
        )
        self._members = checkpoint(
            self._by_component(members, weights)
            .withColumn(
                "period",
                F.pow(2, greatest(floor(log2(sampling_interval)), lit(0))).cast("long"),
            )
            .withColumn("phase", pmod(xxhash64("account", lit("draw")), "period"))
        )
        self._edges = checkpoint(
            lookup(
                edges,
                self._members.selectExpr("account AS src", "period", "phase"),
                "src",
                "dst",
                hot=hot,
            )
        )
        self._search = PathSearch(self._edges, hot, with_shares)
        self._first = checkpoint(self._draws(self._search, 0, _NUM_TALLIES))

    def _by_component(
        self, accounts: DataFrame, components: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return lookup(accounts, components, "component_id", "account", how, self._large)

    def _draws(self, search: PathSearch, first: int, end: int) -> DataFrame:
        """Compute path sums for the draws in ``[first, end)``.

        Sources included in every sample get a separate tally because they add no sampling error.
        """
        tally = when(
            col("period") > _NUM_TALLIES, col("phase") % _NUM_TALLIES
        ).otherwise(_NUM_TALLIES)
        partial_sums = search.from_chosen(_times_drawn(first, end), tally)
        return aggregate_path_sums(partial_sums, "account", "tally")

    def distance_sums(self) -> DataFrame:
        """Estimate distance sums by adaptive sampling (Cohen et al., 2014).

        An account converges once enough sampled sources reach it, and so does everything downstream of it. Converged
        accounts can therefore be pruned without changing any distance, so each larger sample searches a smaller graph.
        """
        converged = []
        members = self._members
        search = self._search
        sums = self._first
        num_draws = _NUM_TALLIES
        while True:
            estimates = checkpoint(
                self._judge_distances(
                    members, aggregate_path_sums(sums, "account"), num_draws
                )
            )
            converged.append(
                estimates.filter("is_settled").selectExpr(
                    "account", "reach_count", "distance_sum"
                )
            )
            members = estimates.filter("NOT is_settled").select(members.columns)
            if members.isEmpty():
                return reduce(DataFrame.unionByName, converged).withColumn(
                    "path_share", lit(0.0)
                )
            search = search.distances_among(members.select("account"))
            num_draws *= _NUM_TALLIES
            sums = self._draws(search, 0, num_draws)

    def _judge_distances(
        self, members: DataFrame, sums: DataFrame, num_draws: int
    ) -> DataFrame:
        """Rescale the sums by each component's sampled weight and flag the accounts that have converged.

        The rescaling cancels most of the sampling error.
        """
        weight = _times_drawn(0, num_draws) * (1 + col("feeders"))
        coverage = self._members.groupBy("component_id").agg(
            F.sum(weight).alias("caught"), F.max("period").alias("longest")
        )
        reach_ratio = try_divide(col("reach_count") + weight, col("caught"))
        sample_rate = least(num_draws / col("longest"), lit(1.0))
        variance = try_divide(
            (1 - sample_rate) * (1 - reach_ratio + _DISTANCE_VARIANCE),
            sample_rate * reach_ratio * col("weight"),
        )
        within_tolerance = coalesce(
            variance <= (self._accuracy.closeness / _CLOSENESS_Z_SCORE) ** 2, lit(False)
        )
        scale = try_divide("weight", "caught")
        scaled = {
            name: F.round(col(name) * scale).cast("long")
            for name in ("reach_count", "distance_sum")
        }
        return (
            self._by_component(
                members.join(sums, "account", "left").fillna(0, list(scaled)), coverage
            )
            .withColumn("is_settled", (sample_rate == 1) | within_tolerance)
            .withColumns(scaled)
        )

    def path_shares(self) -> DataFrame:
        """Estimate path shares, adding draws for components that exceed the tolerance. No draw is searched twice."""
        converged = []
        members = self._members
        sums = self._first
        num_draws = _NUM_TALLIES
        while True:
            estimates = checkpoint(self._tallied_shares(members, sums, num_draws))
            unconverged = checkpoint(
                self._draws_needed(estimates, num_draws).filter(
                    col("needed") > num_draws
                )
            )
            converged.append(
                self._by_component(estimates, unconverged, "left_anti").select(
                    "account", "path_share"
                )
            )
            required_draws = unconverged.agg(F.min("needed")).first()[0]
            if required_draws is None:
                shares = reduce(DataFrame.unionByName, converged)
                return shares.selectExpr(
                    "account", "0L AS reach_count", "0L AS distance_sum", "path_share"
                )
            members = self._by_component(self._members, unconverged, "left_semi")
            edges = checkpoint(
                lookup(
                    self._edges,
                    unconverged,
                    "component_id",
                    ("src", "dst"),
                    "left_semi",
                )
            )
            previous_draws = num_draws
            num_draws = 2 ** math.ceil(math.log2(required_draws))
            new_sums = self._draws(
                PathSearch(edges, self._hot), previous_draws, num_draws
            )
            sums = checkpoint(
                aggregate_path_sums(sums.unionByName(new_sums), "account", "tally")
            )
            release_checkpoints(edges)

    def _tallied_shares(
        self, members: DataFrame, sums: DataFrame, num_draws: int
    ) -> DataFrame:
        """Return each account's mean path share, per-tally estimates, and total ``share`` with leaf-to-leaf paths."""
        share = expr("path_share + double(reach_count) * drains")
        leaf_paths = expr("double(feeders) * drains - two_way_leaves")
        tallies = [
            F.sum(when(col("tally") == tally, share).otherwise(0))
            for tally in range(_NUM_TALLIES)
        ]
        return (
            members.join(sums, "account", "left")
            .groupBy("account", "component_id", "weight", "period")
            .agg(
                (F.sum(share) / num_draws).alias("path_share"),
                (coalesce(F.sum(share), lit(0)) / num_draws + F.max(leaf_paths)).alias(
                    "share"
                ),
                array(*(tally * _NUM_TALLIES / num_draws for tally in tallies)).alias(
                    "tallies"
                ),
            )
        )

    def _draws_needed(self, estimates: DataFrame, num_draws: int) -> DataFrame:
        """Estimate the number of draws each component needs to meet the error tolerance."""
        accuracy = self._accuracy
        tallies = [col("tallies")[tally] for tally in range(_NUM_TALLIES)]
        tolerance = accuracy.absolute * col("weight") ** 2 + accuracy.of_own * col(
            "share"
        )
        error = _ACCOUNT_Z_SCORE * _standard_error(tallies)
        by_excess = struct(
            (error - tolerance).alias("excess"),
            error.alias("error"),
            tolerance.alias("allowed"),
        )
        components = estimates.groupBy("component_id").agg(
            F.max(by_excess).alias("worst"),
            F.max("share").alias("largest"),
            F.sum("share").alias("sum"),
            array(*map(F.sum, tallies)).alias("tallies"),
            F.max("period").alias("longest"),
        )
        # Even when the tallies agree, the sample may have missed a source with a single path.
        error_floor = col("longest") / num_draws
        errors = [
            col("worst.error") + error_floor,
            _SUM_Z_SCORE * _standard_error(tallies) + error_floor,
        ]
        bounds = [
            col("worst.allowed") + accuracy.of_largest * col("largest"),
            accuracy.of_sum * col("sum"),
        ]
        error_ratio = greatest(
            *(
                error / greatest(bound, lit(1e-6))
                for error, bound in zip(errors, bounds)
            )
        )
        # Sources are sampled without replacement within a period, so variance scales with 1 / num_draws - 1 / longest.
        draws_with_replacement = num_draws * error_ratio**2
        required_draws = least(
            draws_with_replacement / (1 + draws_with_replacement / col("longest")),
            "longest",
        )
        return components.select("component_id", required_draws.alias("needed"))


def _standard_error(tallies: list[Column]) -> Column:
    """Return the standard error of the mean of independent estimates."""
    sum_squared_deviations = (
        sum(tally * tally for tally in tallies) - sum(tallies) ** 2 / _NUM_TALLIES
    )
    return sqrt(
        greatest(sum_squared_deviations, lit(0.0)) / (_NUM_TALLIES * (_NUM_TALLIES - 1))
    )
