"""Extract byte n-grams from words, packing each into an integer with its last byte least significant.

Text is lowercased and split on non-alphanumeric ASCII characters. Each word is left-padded with zero bytes and
terminated by one, so a word of ``m`` bytes has ``m + 1`` n-grams and none crosses a word boundary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.llm.batches import bytes_to_texts, texts_to_bytes, split_words

# Maximum number of bytes that fit in a positive signed 64-bit integer.
MAX_ORDER = 7

_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class WordNgrams(NamedTuple):
    """Dictionary-encoded words and n-grams for a batch of texts, so each distinct value is processed only once."""

    row_of_word: np.ndarray
    words: np.ndarray
    ngrams_of_word: pa.ListArray
    ngrams: np.ndarray


def word_ngrams(texts: pa.Array, order: int) -> WordNgrams:
    """Extract words and their n-grams. ``words`` indexes into ``ngrams_of_word``, whose lists index into ``ngrams``."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    words, row_indices = split_words(bytes_to_texts(_WORD_BYTES.take(data), offsets))
    words = words.dictionary_encode()
    data, offsets = texts_to_bytes(words.dictionary)
    symbols = np.insert(data, offsets[1:], 0)
    packed = symbols.astype(np.int64)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, order):
        lagged = np.roll(symbols, lag)
        in_word &= lagged != 0
        packed |= (lagged * in_word).astype(np.int64) << 8 * lag
    ngrams = pa.array(packed).dictionary_encode()
    ngrams_of_word = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), ngrams.indices
    )
    return WordNgrams(
        row_indices,
        words.indices.to_numpy(),
        ngrams_of_word,
        ngrams.dictionary.to_numpy(),
    )
