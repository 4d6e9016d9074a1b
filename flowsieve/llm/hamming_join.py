"""Link 64-bit fingerprints within a small Hamming distance, using a grid range join on their segment popcounts.

Each fingerprint is embedded as a *point*: the popcount of each of its 32 two-bit segments. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance.
Wider segments would cluster nearly all points around the centre, where no grid could separate them.

The coordinates are split into groups. Two points within distance ``d`` differ in at most ``d`` groups, so they
share a cell in one of the grids that omit ``d`` groups. Within a cell, pairs are filtered by Manhattan distance
and then verified by exact Hamming distance. More groups mean more grids but sparser cells; the group count is
chosen from the input size and never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
)

from flowsieve.arguments import InputError, require_at_least
from flowsieve.llm.batches import list_lengths, slice_by_size
from flowsieve.llm.broadcasts import broadcast_if_small
from flowsieve.session import shuffle_partitions, task_count
from flowsieve.sources.scratch import checkpoint

SEGMENTS = 32
POINTS_PER_PART = 2048

_LOW_BITS = 0x5555555555555555

# Probability that two random segments have the same popcount: 1/16 + 4/16 + 1/16.
_EQUAL_COUNT_PROBABILITY = 0.375

# Replicating a point to one more grid costs about this many comparisons.
_COMPARISONS_PER_ROW = 250

_POINTS_PER_BATCH = 16_384


def embed_fingerprint(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary, so the popcount of two points' XOR is their Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def choose_group_count(n_points: int, max_distance: int) -> int:
    """Return the number of coordinate groups with the lowest expected cost."""

    def estimate_cost(groups: int) -> float:
        neighbours = n_points * _EQUAL_COUNT_PROBABILITY ** (
            SEGMENTS * (groups - max_distance) / groups
        )
        return math.comb(groups, max_distance) * (_COMPARISONS_PER_ROW + neighbours / 2)

    return min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost)


def grid_masks(groups: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid that extracts a point's cell key."""
    group_bits = [
        sum(3 << 2 * segment for segment in range(group, SEGMENTS, groups))
        for group in range(groups)
    ]
    masks = [sum(subset) for subset in combinations(group_bits, groups - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    groups: int | None = None,
    points_per_part: int = POINTS_PER_PART,
) -> DataFrame:
    """Return distinct ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and deduplicated. A cell emits fewer edges than it has points, however many
    pairs match. Connected fingerprints are chained in ascending order to avoid high-degree nodes in large components.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise InputError(
            f"max_distance must be from 0 to {SEGMENTS - 1}, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    n_points = fingerprints.count()
    groups = groups or choose_group_count(n_points, max_distance)
    require_at_least(max_distance + 1, groups=groups)
    masks = grid_masks(groups, max_distance)
    cell_assignments = (
        fingerprints.select(
            "fingerprint", embed_fingerprint(col("fingerprint")).alias("point")
        )
        .select("*", posexplode(lit(masks).cast("array<long>")).alias("grid", "mask"))
        .selectExpr("grid", "point & mask AS cell", "fingerprint")
    )
    member = struct(embed_fingerprint(col("fingerprint")).alias("point"), "fingerprint")
    tiles = (
        _assign_tiles(cell_assignments, points_per_part)
        .repartition(
            task_count(spark, n_points * len(masks), shuffle_partitions(spark)),
            "grid",
            "cell",
            "tile",
        )
        .groupBy("grid", "cell", "tile")
        .agg(collect_list(member).alias("members"))
        .filter(size("members") > 1)
    )
    link_tiles = partial(_link_tiles, max_distance=max_distance)
    return (
        tiles.select("members").mapInArrow(link_tiles, "src long, dst long").distinct()
    )


def _assign_tiles(cell_assignments: DataFrame, points_per_part: int) -> DataFrame:
    """Hash-partition skewed cells into parts, with one ``tile`` per pair of parts. Other cells get a single tile."""
    part_counts = cell_assignments.groupBy("grid", "cell").agg(
        ceil(count("*") / points_per_part).alias("parts")
    )
    skewed_cells = broadcast_if_small(checkpoint(part_counts.filter("parts > 2")))
    return (
        cell_assignments.join(skewed_cells, ["grid", "cell"], "left")
        .fillna(2, "parts")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS own",
            "explode(sequence(0L, parts - 1)) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "grid",
            "cell",
            "least(own, other) * parts + greatest(own, other) AS tile",
            "fingerprint",
        )
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = list_lengths(batch["members"])
        for tile_slice in slice_by_size(sizes, _POINTS_PER_BATCH):
            points, fingerprints = (
                field.to_numpy()
                for field in batch["members"][tile_slice].flatten().flatten()
            )
            root = _find_roots(
                points.view(np.uint64),
                fingerprints.view(np.uint64),
                sizes[tile_slice],
                max_distance,
            )
            order = np.lexsort((fingerprints, root))
            chain = fingerprints[order]
            is_linked = np.diff(root[order]) == 0
            yield pa.record_batch(
                {"src": chain[1:][is_linked], "dst": chain[:-1][is_linked]}
            )


def _find_roots(
    points: np.ndarray, fingerprints: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each member's component, running union-find on all concatenated tiles at once."""
    root = np.arange(len(points))
    members = root.copy()
    n_remaining = np.repeat(sizes.cumsum(), sizes) - root - 1
    for offset in range(1, sizes.max()):
        members = members[n_remaining >= offset]
        n_remaining = n_remaining[n_remaining >= offset]
        left = members[
            np.bitwise_count(points[members] ^ points[offset:][members]) <= max_distance
        ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[offset:][left])
            <= max_distance
        ]
        while len(left := left[root[left] != root[offset:][left]]):
            edge_roots = root[left], root[offset:][left]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    return root
