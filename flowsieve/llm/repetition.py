"""Repetition-based text quality rules, following Rae et al. (2021). No shuffle is required."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from flowsieve.arguments import require_at_least
from flowsieve.llm.batches import byte_lengths, flatten_lists, splitmix64, split_words
from flowsieve.llm.columns import apply_text_udf, with_struct_fields

# Characters that are typical of markup and spam.
SYMBOLS = "[#*$%&|<>]"

# Thresholds from the paper: the maximum percentage of characters in duplicate n-grams, keyed by n-gram length.
NGRAM_CHAR_PERCENT = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "line_chars",
    "n_dup_lines",
    "dup_line_chars",
)

# The rolling hash base. It must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. A text fails if it has fewer than ``min_words`` words or exceeds any percentage."""

    min_words: int = 10
    window_words: int = 5
    repeat_word_percent: float = 20
    dup_line_percent: float = 30
    dup_line_char_percent: float = 20
    ngram_char_percent: Mapping[int, float] = field(
        default_factory=NGRAM_CHAR_PERCENT.copy
    )

    def violations(self) -> dict[str, Column]:
        def exceeds(count_col: str, max_percent: float, total_col: str) -> Column:
            return 100 * col(count_col) > max_percent * col(total_col)

        return {
            "few_words": col("n_words") < self.min_words,
            "repeat_words": exceeds(
                "n_repeat_words", self.repeat_word_percent, "n_words"
            ),
            "dup_lines": exceeds("n_dup_lines", self.dup_line_percent, "n_lines"),
            "dup_line_chars": exceeds(
                "dup_line_chars", self.dup_line_char_percent, "line_chars"
            ),
        } | {
            _ngram_column(length): exceeds(
                _ngram_column(length), max_percent, "word_chars"
            )
            for length, max_percent in self.ngram_char_percent.items()
        }


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for each ``text``, its ``failed_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace, characters are code points, and blank lines are ignored.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` and ``line_chars`` describe the whole text.
    * ``n_dup_lines`` and ``dup_line_chars`` cover lines that duplicate an earlier line.
    * ``n_repeat_words`` counts the words in windows that occur at least twice. ``dup_5gram_chars`` and similar
      columns count the word characters in duplicate n-grams. First occurrences are included, and overlaps count once.

    Null text is treated as empty, so all metrics are zero. Rows are evaluated independently and need no ``doc_id``.
    """
    lengths = sorted({rules.window_words, *rules.ngram_char_percent})
    require_at_least(1, ngram_length=lengths[0])
    schema = ", ".join(
        f"{name} long"
        for name in (*_COUNTS, "n_repeat_words", *map(_ngram_column, lengths))
    )
    metrics = with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_metrics, lengths=lengths, window=rules.window_words),
            schema,
        ),
    )
    failed_rules = array_compact(
        array(*(when(violated, name) for name, violated in rules.violations().items()))
    )
    return metrics.withColumn("failed_rules", failed_rules).withColumn(
        "kept", size("failed_rules") == 0
    )


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_chars"


def _compute_metrics(
    texts: pa.Array, lengths: Sequence[int], window: int
) -> dict[str, np.ndarray]:
    def sum_by_row(
        row_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_idx, weights, len(texts)).astype(np.int64)

    words, row_idx = split_words(texts)
    word_chars = pc.utf8_length(words).to_numpy()
    line_row_idx, line_chars, is_duplicate = _line_stats(texts)
    metrics = {
        "n_words": sum_by_row(row_idx),
        "word_chars": sum_by_row(row_idx, word_chars),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64),
        "n_lines": sum_by_row(line_row_idx),
        "line_chars": sum_by_row(line_row_idx, line_chars),
        "n_dup_lines": sum_by_row(line_row_idx[is_duplicate]),
        "dup_line_chars": sum_by_row(
            line_row_idx[is_duplicate], line_chars[is_duplicate]
        ),
    }
    hasher = _NgramHasher(_factorize_per_row(words, row_idx))
    starts = np.arange(len(words))
    for length in lengths:
        # An n-gram can only be a duplicate if its prefix is, so reuse the previous length's start positions.
        starts = starts[starts + length <= len(words)]
        starts = hasher.duplicated(
            starts[row_idx[starts] == row_idx[starts + length - 1]], length
        )
        is_covered = np.zeros(len(words), bool)
        for offset in range(length):
            is_covered[starts + offset] = True
        metrics[_ngram_column(length)] = sum_by_row(
            row_idx[is_covered], word_chars[is_covered]
        )
        if length == window:
            metrics["n_repeat_words"] = sum_by_row(row_idx[is_covered])
    return metrics


def _factorize_per_row(values: pa.Array, row_idx: np.ndarray) -> np.ndarray:
    """Encode each distinct (row index, value) pair as a unique integer."""
    return (row_idx << 32 | values.dictionary_encode().indices.to_numpy()).view(
        np.uint64
    )


def _line_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's row index, length, and whether it duplicates an earlier line in that row."""
    lines, row_idx = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    lines = lines.filter(has_word)
    row_idx = row_idx[has_word]
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(_factorize_per_row(lines, row_idx), return_index=True)[1]
    ] = False
    return row_idx, pc.utf8_length(lines).to_numpy(), is_duplicate


class _NgramHasher:
    """A rolling hash over a sequence. After one pass, an n-gram of any length is hashed in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._words = words
        self._prefixes = np.cumulative_sum(
            splitmix64(words + 1) * powers, include_initial=True
        )

    def duplicated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the ``starts`` that share an n-gram with another start. Hash matches are verified word by word."""
        hashes = (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverse_powers[starts]
        order = np.argsort(hashes)
        hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
        left = starts[order[hash_matches]]
        right = starts[order[hash_matches + 1]]
        for offset in range(length):
            is_match = self._words[left + offset] == self._words[right + offset]
            left, right = left[is_match], right[is_match]
        is_duplicate = np.zeros(len(self._words), bool)
        is_duplicate[left] = is_duplicate[right] = True
        return np.flatnonzero(is_duplicate)
