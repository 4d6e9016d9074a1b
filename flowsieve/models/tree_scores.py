"""Vectorized batch scoring of payments with a decision tree or random forest.

Spark ML builds a feature vector per payment and searches it at every node of every tree. Here each node evaluates a
whole column at once. Votes are summed in the same order, so the scores are bit-identical to Spark ML's.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Node(NamedTuple):
    """A tree node. A row goes ``left`` if its feature is in ``values`` (when ``is_set``) or else at most ``values[0]``."""

    left: int
    right: int
    slot: int
    values: tuple[float, ...]
    is_set: bool


def slot_sources(num_numeric: int, widths: Iterable[int]) -> list[tuple[int, int]]:
    """Map each feature vector slot to its input column and category index (-1 for numeric features)."""
    categorical = [
        (column, category)
        for column, width in enumerate(widths, num_numeric)
        for category in range(width)
    ]
    return [(column, -1) for column in range(num_numeric)] + categorical


def tree_scores(
    nodes: Iterable[tuple[int, Any]],
    is_forest: bool,
    numeric_cols: Sequence[str],
    widths: dict,
) -> Column:
    """Compute ``score`` and ``raw_score`` from saved Spark ML nodes. Rows must already have their category indexes."""
    trees = _parse_trees(nodes, is_forest)
    sources = slot_sources(len(numeric_cols), widths.values())

    @arrow_udf("score double, raw_score double")
    def scores(*columns: pa.Array) -> pa.Array:
        clean, flagged = _compute_votes(trees, sources, columns).T
        return pa.StructArray.from_arrays(
            [flagged / (clean + flagged), flagged], ["score", "raw_score"]
        )

    return scores(*_input_columns(numeric_cols, widths))


def permuted_scores(
    nodes: Iterable[tuple[int, Any]],
    is_forest: bool,
    numeric_cols: Sequence[str],
    widths: dict,
    permuted_col: str,
) -> Column:
    """Return an array of a row's baseline score, then its score with each input in turn from the struct ``permuted_col``."""
    trees = _parse_trees(nodes, is_forest)
    sources = slot_sources(len(numeric_cols), widths.values())
    num_inputs = len(numeric_cols) + len(widths)

    @arrow_udf("array<double>")
    def scores(*columns: pa.Array) -> pa.Array:
        clean, flagged = _compute_permuted_votes(
            trees, sources, columns[:num_inputs], columns[num_inputs:]
        ).T
        offsets = np.arange(len(clean) + 1, dtype=np.int32) * (num_inputs + 1)
        return pa.ListArray.from_arrays(offsets, (flagged / (clean + flagged)).ravel())

    return scores(
        *_input_columns(numeric_cols, widths),
        *_input_columns(numeric_cols, widths, f"{permuted_col}."),
    )


def _input_columns(
    numeric_cols: Sequence[str], widths: dict, prefix: str = ""
) -> list[Column]:
    numeric_inputs = [col(prefix + name).cast("double") for name in numeric_cols]
    return numeric_inputs + [col(f"{prefix}{name}_index") for name in widths]


def _parse_trees(
    nodes: Iterable[tuple[int, Any]], is_forest: bool
) -> list[tuple[list[_Node], np.ndarray]]:
    by_tree = groupby(
        sorted(nodes, key=lambda entry: (entry[0], entry[1]["id"])),
        lambda entry: entry[0],
    )
    return [
        _parse_tree([node for _, node in entries], is_forest) for _, entries in by_tree
    ]


def _parse_tree(saved_nodes: list, is_forest: bool) -> tuple[list[_Node], np.ndarray]:
    """Return the parsed nodes and their votes: class probabilities for a forest, class counts for a single tree."""
    nodes = []
    votes = np.array([node["impurityStats"] for node in saved_nodes])
    for node in saved_nodes:
        slot, values, num_categories = node["split"]
        nodes.append(
            _Node(
                node["leftChild"],
                node["rightChild"],
                slot,
                tuple(values),
                num_categories > 0,
            )
        )
    totals = votes.sum(axis=1, keepdims=True)
    return nodes, votes / np.where(totals > 0, totals, 1) if is_forest else votes


def _make_split_evaluator(
    sources: list[tuple[int, int]], inputs: Sequence[pa.Array]
) -> Callable[..., np.ndarray]:
    """Build a function that returns the mask of rows going left at a split. Results are cached across trees."""
    columns = [column.to_numpy(zero_copy_only=False) for column in inputs]
    if any(np.isnan(column).any() for column in columns):
        raise ValueError("a payment with a null or NaN input cannot be scored")

    @cache
    def goes_left(
        slot: int, values: tuple[float, ...], is_categorical: bool
    ) -> np.ndarray:
        column, category = sources[slot]
        feature = columns[column] if category < 0 else columns[column] == category
        return np.isin(feature, values) if is_categorical else feature <= values[0]

    return goes_left


def _compute_votes(
    trees: list[tuple], sources: list[tuple[int, int]], columns: Sequence[pa.Array]
) -> np.ndarray:
    vote_totals = np.zeros((len(columns[0]), 2))
    goes_left = _make_split_evaluator(sources, columns)
    for nodes, votes in trees:
        vote_totals += votes.take(_find_leaves(nodes, goes_left), axis=0)
    return vote_totals


def _compute_permuted_votes(
    trees: list[tuple],
    sources: list[tuple[int, int]],
    original: Sequence[pa.Array],
    permuted: Sequence[pa.Array],
) -> np.ndarray:
    """Return baseline votes, then votes with each column permuted. A tree is re-evaluated only for columns it uses."""
    eval_original = _make_split_evaluator(sources, original)
    eval_permuted = _make_split_evaluator(sources, permuted)

    def goes_left(permuted_index: int, slot: int, *split_args: Any) -> np.ndarray:
        return (eval_permuted if sources[slot][0] == permuted_index else eval_original)(
            slot, *split_args
        )

    vote_totals = np.zeros((len(original) + 1, len(original[0]), 2))
    for nodes, votes in trees:
        baseline = votes.take(_find_leaves(nodes, eval_original), axis=0)
        used = {sources[node.slot][0] for node in nodes if node.left >= 0}
        for column, total in enumerate(vote_totals, start=-1):
            total += (
                votes.take(_find_leaves(nodes, partial(goes_left, column)), axis=0)
                if column in used
                else baseline
            )
    return vote_totals


def _find_leaves(
    nodes: list[_Node], goes_left: Callable[..., np.ndarray], node_id: int = 0
) -> np.ndarray:
    """Return the leaf each row reaches from ``node_id``. Nodes are in preorder, so the right subtree has higher ids."""
    left, right, *split_args = nodes[node_id]
    if left < 0:
        return np.min_scalar_type(len(nodes)).type(node_id)
    left_leaves = _find_leaves(nodes, goes_left, left)
    right_leaves = _find_leaves(nodes, goes_left, right)
    return right_leaves - goes_left(*split_args).view(np.uint8) * (
        right_leaves - left_leaves
    )
