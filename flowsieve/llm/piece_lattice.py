"""Optimal segmentation of words into pieces, using only relational operators.

The substrings of a word that are in the vocabulary form the edges of its lattice, and the Viterbi algorithm finds
the maximum-weight path through it. A single-character step is always allowed and has zero weight, so it needs
no row of its own. The path weight depends on the model type:

* Unigram: the log-probability gain of its pieces over single characters.
* BPE: the priorities of all merges within its pieces, sorted descending and compared lexicographically.
  BPE greedily applies the highest-priority merge available, so its result is exactly the maximum-weight path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    collect_list,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from flowsieve.llm.piece_model import PieceModel
from flowsieve.sources.local import create_small_dataframe


class _Weights(NamedTuple):
    """A model's piece weights, and the function that adds an edge to a path's weight."""

    data_type: str
    of_pieces: Mapping[str, object]
    of_empty_path: Column
    extend: Callable[[Column, Column], Column]


def _weights(model: PieceModel) -> _Weights:
    if model.is_bpe:
        return _Weights(
            "array<long>",
            model.merge_priorities(),
            array().cast("array<long>"),
            _add_merges,
        )
    return _Weights(
        "double", model.gains(), lit(0.0), lambda path, edge: path + edge.weight
    )


def _add_merges(path: Column, edge: Column) -> Column:
    shifted_priorities = transform(edge.weight, lambda priority: priority - edge.start)
    return sort_array(concat(path, shifted_priorities), asc=False)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the optimal segmentation as ``path``. Input rows must be distinct and have a non-empty ``word``.

    A path lists piece ids, with single-character steps encoded as -1 minus the code point. If the input is
    partitioned by any of its columns, no edges are shuffled.
    """
    weights = _weights(model)
    edges = collect_list(struct("stop", "start", "id", "weight")).alias("edges")
    lattices = _edges(words, model, weights).groupBy(*words.columns).agg(edges)
    return lattices.select(
        *words.columns, _viterbi(sort_array("edges"), weights).alias("path")
    )


def _edges(words: DataFrame, model: PieceModel, weights: _Weights) -> DataFrame:
    """Return one row per piece in each word. Unmatched bigrams are kept so that a row ends at every position."""
    rows = (
        (piece, model.ids[piece], weight)
        for piece, weight in weights.of_pieces.items()
        if len(piece) > 1
    )
    pieces = create_small_dataframe(
        words.sparkSession, rows, f"piece string, id int, weight {weights.data_type}"
    )
    max_length = max(2, *map(len, model.ids))
    # Presort by word so that the edges can be grouped in linear time.
    substrings = (
        words.sortWithinPartitions(*words.columns)
        .selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {max_length}, 0), greatest(stop - 2, 0))) AS start",
        )
        .selectExpr("*", "substr(word, start + 1, stop - start) AS piece")
    )
    return substrings.join(broadcast(pieces), "piece", "left").filter(
        "id IS NOT NULL OR stop - start <= 2"
    )


def _viterbi(edges: Column, weights: _Weights) -> Column:
    """Fold the edges, sorted by end position, into the best incoming step per position, then backtrack."""

    def make_step(weight: Column, length: Column, piece_id: Column) -> Column:
        # Field order matters: ties on weight are broken in favour of the longer last piece.
        return struct(
            weight.alias("weight"), length.alias("length"), piece_id.alias("id")
        )

    def relax(best: Column, edge: Column) -> Column:
        weight = weights.extend(best[edge.start].weight, edge)
        edge_step = when(
            edge.id.isNotNull(), make_step(weight, edge.stop - edge.start, edge.id)
        )
        char_step = make_step(element_at(best, -1).weight, lit(1), null_id)
        return when(
            size(best) == edge.stop, array_append(best, greatest(char_step, edge_step))
        ).otherwise(
            array_append(
                F.slice(best, 1, edge.stop), greatest(element_at(best, -1), edge_step)
            )
        )

    null_id = lit(None).cast("int")
    return aggregate(
        edges,
        array(make_step(weights.of_empty_path, lit(0), null_id)),
        relax,
        _trace_back,
    )


def _trace_back(best: Column) -> Column:
    """Reconstruct the path by backtracking through the best steps from the end of the word."""

    def make_state(position: Column, path: Column) -> Column:
        return struct(position.alias("position"), path.alias("path"))

    def backtrack(acc: Column, position: Column) -> Column:
        symbol = coalesce(
            best[position].id, -1 - F.ascii(substr("word", position, lit(1)))
        )
        new_state = make_state(
            position - best[position].length, array_prepend(acc.path, symbol)
        )
        return when(acc.position == position, new_state).otherwise(acc)

    end = size(best) - 1
    return aggregate(
        sequence(end, lit(1)), make_state(end, array().cast("array<int>")), backtrack
    ).path
