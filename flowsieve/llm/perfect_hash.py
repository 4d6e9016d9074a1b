"""A minimal perfect hash for 128-bit keys, using about 3.3 bits per key (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a unique position sets that bit; colliding keys move on to the
next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flowsieve.llm.batches import offsets, splitmix64

_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps a fixed set of ``n`` keys to slots 0 to ``n - 1``. Each key is a row of two uint64 values."""

    def __init__(self, level_words: Sequence[int], words: np.ndarray) -> None:
        self.level_words = list(level_words)
        self.words = words
        self._bits_before = offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            n_words = -(-len(keys) // _KEYS_PER_WORD)
            positions = _bit_positions(keys, len(levels), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (n_words, level_offset) in enumerate(
            zip(self.level_words, offsets(self.level_words))
        ):
            word, bit = np.divmod(_bit_positions(keys[pending], level, n_words), 64)
            # Shift the key's bit to the most significant position, leaving only the preceding bits below it.
            shifted = self.words[level_offset + word] << (63 - bit).astype(np.uint64)
            is_set = shifted >= 2**63
            slots[pending[is_set]] = (
                self._bits_before[level_offset + word] + np.bitwise_count(shifted) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % (64 * n_words)
    ).astype(np.int64)
