"""NumPy kernels for tree training: aggregate class counts per candidate split and select the best split.

A *cell* is a distinct combination of feature bins and label, with its training row count. Node ``k`` of a tree has
children ``2k`` and ``2k + 1``. A node's *histogram* holds both class counts for every bin of every column. Sibling
histograms sum to their parent's, so only the smaller sibling has to be counted (histogram subtraction).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For cells with up to this many rows, sampling individual rows is faster than one Poisson draw per cell.
_FEW_COPIES = 4

# Chunk size, in cells, that keeps the working arrays within the CPU cache.
_CELLS_PER_STEP = 1000

# Up to this many possible key combinations, counting jointly and marginalizing is faster than counting each column.
_MAX_JOINT_KEYS = 150_000

# Leave the sign bit unset.
_WORD_BITS = 63


class Sampling(NamedTuple):
    """Settings for per-tree row sampling and per-node feature sampling.

    Indexed by feature vector slot: ``column`` is the source cell column, ``value`` is the category index (-1 for
    numeric features), and ``splits`` is the number of candidate splits. ``bins`` is indexed by column.
    """

    seed: int
    bootstrap: bool
    slots_per_node: int
    column: list[int]
    value: list[int]
    splits: list[int]
    bins: list[int]

    def slots_of(self, tree: int, node: int) -> list[int]:
        rng = np.random.default_rng([self.seed, 0, tree, node])
        return sorted(
            rng.choice(len(self.column), self.slots_per_node, replace=False).tolist()
        )


class Tree(NamedTuple):
    """A partially built tree: the slot and split index of each internal node, and the candidate slots of each open node.

    Nodes in ``counted`` get full histograms. If it is empty, each open node is counted for its candidate slots only.
    """

    divided: dict[int, tuple[int, int]]
    open: dict[int, list[int]]
    counted: list[int]


# Computes a tree's counts for one block from the per-cell sample weights.
_Counter = Callable[[np.ndarray, Tree], np.ndarray]


class BitField(NamedTuple):
    """The position of a cell column within the 64-bit words that form the cell's grouping key."""

    word: str
    shift: int
    mask: int


def allocate_bit_fields(max_values: Iterable[int]) -> list[BitField]:
    """Allocate a bit field per column from its maximum value, preserving the columns' sort order in the packed words."""
    fields, word, shift = [], 0, _WORD_BITS
    for bits in (value.bit_length() for value in max_values):
        word, shift = (
            (word, shift - bits) if bits <= shift else (word + 1, _WORD_BITS - bits)
        )
        fields.append(BitField(f"word_{word}", shift, 2**bits - 1))
    return fields


def cell_words(
    batches: Iterable[pa.RecordBatch],
    thresholds: list[list[float]],
    fields: list[BitField],
) -> Iterator[pa.RecordBatch]:
    """Bin each row's numeric features and bit-pack them with its category indexes and label."""
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        words = {}
        for bins, (word, shift, _) in zip(
            [*map(_bin_indices, columns, thresholds), *columns[len(thresholds) :]],
            fields,
        ):
            words[word] = words.get(word, 0) | bins.astype(np.int64) << shift
        yield pa.record_batch(words)


def _bin_indices(values: np.ndarray, thresholds: list[float]) -> np.ndarray:
    """Return each value's bin index, which is the number of thresholds below it."""
    if thresholds and np.isnan(values).any():
        raise ValueError("a payment with a null or NaN input cannot be trained on")
    return np.searchsorted(thresholds, values)


def _key_type(num_bins: int) -> np.dtype:
    return np.min_scalar_type(2 * num_bins - 1)


def pack_cells(cells: pa.Table, fields: list[BitField]) -> pa.Table:
    """Pack a block of cells into a single row, sorted so that the result is independent of input order.

    A cell's *key* in each column is ``2 * bin + label``. Arrays are stored as bytes, which Spark passes through as is.
    """
    cells = cells.sort_by(
        [(word, "ascending") for word in dict.fromkeys(field.word for field in fields)]
    )
    *columns, label = (
        cells[word].to_numpy() >> shift & mask for word, shift, mask in fields
    )
    keys = [
        (2 * bins + label).astype(_key_type(field.mask + 1)).tobytes()
        for bins, field in zip(columns, fields)
    ]
    return pa.table(
        {
            "block": cells["block"][:1],
            "keys": [keys],
            "copies": [cells["copies"].to_numpy().tobytes()],
        }
    )


def bootstrap_weights(
    row_counts: np.ndarray, seeds: Iterable[list[int]]
) -> Iterator[np.ndarray]:
    """Yield per-cell bootstrap weights for each seed, sampling every row a Poisson(1) number of times."""
    large_cells = np.flatnonzero(row_counts > _FEW_COPIES)
    rows = np.repeat(
        np.arange(len(row_counts), dtype=np.int32),
        np.where(row_counts > _FEW_COPIES, 0, row_counts),
    )
    for rng in map(np.random.default_rng, seeds):
        weights = np.bincount(
            rows.take(rng.integers(len(rows), size=rng.poisson(len(rows)))),
            minlength=len(row_counts),
        )
        weights[large_cells] = rng.poisson(row_counts[large_cells])
        yield weights


def count_splits(
    batches: Iterable[pa.RecordBatch], trees: dict[int, Tree], sampling: Sampling
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's packed blocks per tree: histograms for ``counted`` nodes, or else split counts for open nodes."""
    counts = {}
    for block in (block for batch in batches for block in batch.to_pylist()):
        keys = [
            np.frombuffer(column, _key_type(num_bins))
            for column, num_bins in zip(block["keys"], sampling.bins)
        ]
        row_counts = np.frombuffer(block["copies"], np.int64)
        seeds = ([sampling.seed, 1, tree_id, block["block"]] for tree_id in trees)
        sample_weights = (
            bootstrap_weights(row_counts, seeds)
            if sampling.bootstrap
            else [row_counts] * len(trees)
        )
        count = _make_counter(keys, sampling, trees)
        for (tree_id, tree), weights in zip(trees.items(), sample_weights):
            counts[tree_id] = counts.get(tree_id, 0) + count(weights, tree)
    for tree_id, tree_counts in counts.items():
        yield pa.record_batch(
            {"tree": [tree_id], "counts": [tree_counts.astype(np.int64).tobytes()]}
        )


def _goes_left(keys: np.ndarray, category: int, split: int) -> np.ndarray:
    return keys >> 1 <= split if category < 0 else keys >> 1 != category


def _make_counter(
    keys: list[np.ndarray], sampling: Sampling, trees: dict[int, Tree]
) -> _Counter:
    """Build a block's counting function once, for reuse by all trees at the current depth."""
    if not all(tree.counted for tree in trees.values()):
        return partial(_count_tree, keys, sampling)
    return (
        _make_node_counter
        if any(tree.divided for tree in trees.values())
        else _make_root_counter
    )(keys, sampling)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of an array of small non-negative integers, and each element's index into them."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), is_present.cumsum().take(values) - 1


def _joint_columns(
    keys: list[np.ndarray], bins: list[int]
) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Group adjacent columns of low joint cardinality, yielding each group's cell codes and per-column key lookups."""
    codes, key_lookups = np.zeros(len(keys[0]), np.intp), {}
    for column, column_keys in enumerate(keys):
        size = 2 * bins[column]
        if key_lookups and (codes.max() + 1) * size > _MAX_JOINT_KEYS:
            yield codes, key_lookups
            codes, key_lookups = np.zeros_like(codes), {}
        pairs, codes = _factorize(codes * size + column_keys)
        key_lookups = {
            prev: lookup[pairs // size] for prev, lookup in key_lookups.items()
        } | {column: pairs % size}
    yield codes, key_lookups


def _make_root_counter(keys: list[np.ndarray], sampling: Sampling) -> _Counter:
    """Build a counter for root histograms. Every root covers all cells, so counting columns jointly is faster."""
    column_groups = list(_joint_columns(keys, sampling.bins))

    def count(drawn: np.ndarray, _: Tree) -> np.ndarray:
        weights, counts = drawn.astype(float), []
        for codes, key_lookups in column_groups:
            totals = np.bincount(codes, weights)
            counts += [
                np.bincount(lookup, totals, 2 * sampling.bins[column])
                for column, lookup in key_lookups.items()
            ]
        return np.concatenate(counts)

    return count


def _make_node_counter(keys: list[np.ndarray], sampling: Sampling) -> _Counter:
    """Build a counter for non-root histograms. Sets of cells are bitmasks, cached per split and shared across trees."""
    offsets = 2 * np.cumsum([0, *sampling.bins])
    flat_indices = (np.column_stack(keys) + offsets[:-1]).astype(
        np.min_scalar_type(offsets[-1])
    )

    @cache
    def get_left_mask(slot: int, split: int) -> np.ndarray:
        return np.packbits(
            _goes_left(keys[sampling.column[slot]], sampling.value[slot], split)
        )

    def count(drawn: np.ndarray, tree: Tree) -> np.ndarray:
        node_masks = {1: np.packbits(drawn > 0)}
        histograms = np.zeros((len(tree.counted), offsets[-1]))
        for node, rule in sorted(tree.divided.items()):
            node_masks[2 * node] = node_masks[node] & get_left_mask(*rule)
            node_masks[2 * node + 1] = node_masks.pop(node) ^ node_masks[2 * node]
        for node, histogram in zip(tree.counted, histograms):
            cells = np.flatnonzero(np.unpackbits(node_masks[node]).view(bool))
            for start in range(0, len(cells), _CELLS_PER_STEP):
                chunk = cells[start : start + _CELLS_PER_STEP]
                weights = drawn.take(chunk).astype(float).repeat(len(keys))
                histogram += np.bincount(
                    flat_indices.take(chunk, axis=0).ravel(), weights, len(histogram)
                )
        return histograms

    return count


def _count_tree(
    keys: list[np.ndarray], sampling: Sampling, drawn: np.ndarray, tree: Tree
) -> np.ndarray:
    cells_by_node = {1: np.flatnonzero(drawn > 0)}
    counts = []
    for node, (slot, split) in sorted(tree.divided.items()):
        cells = cells_by_node.pop(node)
        goes_left = _goes_left(
            keys[sampling.column[slot]].take(cells), sampling.value[slot], split
        )
        cells_by_node[2 * node], cells_by_node[2 * node + 1] = cells.compress(
            goes_left
        ), cells.compress(~goes_left)
    for node, slots in tree.open.items():
        cells = cells_by_node[node]
        weights = drawn.take(cells).astype(float)
        by_bin = {
            column: np.bincount(
                keys[column].take(cells), weights, 2 * sampling.bins[column]
            ).reshape(-1, 2)
            for column in {sampling.column[slot] for slot in slots}
        }
        counts.append(_class_counts_by_split(by_bin, slots, sampling))
    return np.concatenate(counts)


def _class_counts_by_split(
    by_bin: dict[int, np.ndarray], slots: list[int], sampling: Sampling
) -> np.ndarray:
    """Convert per-bin class counts into the node's totals, followed by the left-child counts of each candidate split."""
    counts = [by_bin[sampling.column[slots[0]]].sum(axis=0)]
    for slot in slots:
        bin_counts = by_bin[sampling.column[slot]]
        category = sampling.value[slot]
        counts.append(
            bin_counts[:-1].cumsum(axis=0).ravel()
            if category < 0
            else counts[0] - bin_counts[category]
        )
    return np.concatenate(counts).reshape(-1, 2)


def gini(class_counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each pair of class counts, or 0 where there are no rows."""
    return (
        2.0
        * class_counts[..., 0]
        * class_counts[..., 1]
        / np.maximum(class_counts.sum(axis=-1), 1.0) ** 2
    )


def _histograms(
    counts: np.ndarray, tree: Tree, parent_histograms: dict[int, bytes]
) -> dict[int, np.ndarray]:
    """Return the open nodes' histograms, deriving each uncounted one by subtracting its sibling's from its parent's."""
    histograms = dict(zip(tree.counted, np.split(counts, len(tree.counted))))
    for node in tree.open.keys() - histograms.keys():
        histograms[node] = (
            np.frombuffer(parent_histograms[node // 2], np.int64).reshape(-1, 2)
            - histograms[node ^ 1]
        )
    return histograms


def find_best_splits(
    partial_counts: pa.Table,
    trees: dict[int, Tree],
    sampling: Sampling,
    parent_histograms: dict[int, dict[int, bytes]],
) -> pa.Table:
    """Sum one tree's partial counts and return each open node's class counts, highest-gain split and histogram, if any."""
    tree_id, offset, best_splits, histograms = (
        partial_counts["tree"][0].as_py(),
        0,
        [],
        {},
    )
    tree = trees[tree_id]
    counts = sum(
        np.frombuffer(part.as_buffer(), np.int64) for part in partial_counts["counts"]
    ).reshape(-1, 2)
    if tree.counted:
        histograms, column_ends = _histograms(
            counts, tree, parent_histograms[tree_id]
        ), np.cumsum(sampling.bins)
        by_bin = {
            node: dict(enumerate(np.split(histograms[node], column_ends)))
            for node in tree.open
        }
        counts = np.concatenate(
            [
                _class_counts_by_split(by_bin[node], slots, sampling)
                for node, slots in tree.open.items()
            ]
        )
    for node, slots in tree.open.items():
        splits = [
            (-1, -1),
            *(
                (slot, split)
                for slot in slots
                for split in range(sampling.splits[slot])
            ),
        ]
        total, left = counts[offset], counts[offset : offset + len(splits)]
        gains = gini(total) - sum(
            side.sum(axis=1) / max(total.sum(), 1) * gini(side)
            for side in (left, total - left)
        )
        best = gains.argmax()
        offset = offset + len(splits)
        histogram = histograms[node].tobytes() if histograms else b""
        best_splits.append(
            (
                tree_id,
                node,
                *splits[best],
                gains[best],
                total.tolist(),
                left[best].tolist(),
                histogram,
            )
        )
    column_names = [
        "tree",
        "node",
        "slot",
        "split",
        "gain",
        "classes",
        "left",
        "histogram",
    ]
    return pa.table(list(map(list, zip(*best_splits))), column_names)
