"""Arrow and NumPy helpers for executor-side functions that process a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64


def releasing_memory(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap ``step`` to release unused Arrow memory when it finishes. Otherwise idle workers stay at peak usage."""

    def wrapper(*args, **kwargs) -> Iterator:
        yield from step(*args, **kwargs)
        release_memory()

    return wrapper


def release_memory() -> None:
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the first item, is less than ``limit``."""
    bounds = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(int(start), int(stop))
        for start, stop in pairwise([0, *bounds, len(sizes)])
        if stop > start
    )


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(byte_lengths(texts) + ROW_BYTES, limit)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries, based on the byte size of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], limit)
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and offsets. This is the inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the source row index of each."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), list_lengths(lists))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and the source row index of each."""
    words, row_indices = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = byte_lengths(words) > 0
    return (
        (words, row_indices)
        if is_word.all()
        else (words.filter(is_word), row_indices[is_word])
    )


def concat_lists(
    lists: pa.ListArray, bounds: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    starts = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        starts[bounds] - starts[0], lists.flatten(), mask=null_mask
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
