"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., 2006).

A block stores 128 ids as offsets from their minimum, bit-packed at a width that fits 90% of them. Larger values
keep their low bits in place and their high bits in the block's exception list. The layout is little-endian::

    minimum u32 | width u8 | exceptions u8 | bytes per high part u8
    128 x width bits
    for each exception: position u8, high part
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowsieve.llm.batches import offsets

BLOCK_IDS = 128
WIDTH_PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_IDS // 8


def encode_blocks(
    ids: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. The last block is padded by repeating the last id."""
    blocks = (
        np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS))
        .astype("<u4")
        .reshape(-1, BLOCK_IDS)
    )
    header = np.zeros(len(blocks), _HEADER)
    header["minimum"] = blocks.min(axis=1)
    blocks -= header["minimum"][:, None]
    percentile_index = max(0, math.ceil(BLOCK_IDS * percentile / 100) - 1)
    widths = _bit_lengths(np.sort(blocks, axis=1)[:, [percentile_index, -1]])
    header["width"], header["high_bytes"] = (
        widths[:, 0],
        (widths[:, 1] - widths[:, 0] + 7) // 8,
    )
    high_bits = blocks >> header["width"][:, None].astype(np.uint32)
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_IDS)
    header["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    sizes = _packed_end(header) + header["exceptions"] * _exception_bytes(header)
    starts = offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    _scatter_bytes(data, starts, header.view(np.uint8).reshape(-1, _HEADER.itemsize))
    for width, indices in _group_indices_by_value(header["width"]):
        _scatter_bytes(
            data, starts[indices] + _HEADER.itemsize, _pack_bits(blocks[indices], width)
        )
    exception_starts = _exception_offsets(header, starts, block_indices)
    data[exception_starts] = positions
    for size, indices in _group_indices_by_value(header["high_bytes"][block_indices]):
        high_parts = (
            high_bits[block_indices[indices], positions[indices]]
            .view(np.uint8)
            .reshape(-1, 4)
        )
        _scatter_bytes(data, exception_starts[indices] + 1, high_parts[:, :size])
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` into a flat array of ids."""
    header = _gather_bytes(data, starts, _HEADER.itemsize).view(_HEADER)[:, 0]
    blocks = np.zeros((len(starts), BLOCK_IDS), "<u4")
    for width, indices in _group_indices_by_value(header["width"]):
        blocks[indices] = _unpack_bits(
            _gather_bytes(
                data, starts[indices] + _HEADER.itemsize, width * _BYTES_PER_BIT
            ),
            width,
        )
    block_indices = np.repeat(np.arange(len(starts)), header["exceptions"])
    exception_starts = _exception_offsets(header, starts, block_indices)
    high_parts = np.zeros((len(block_indices), 4), np.uint8)
    for size, indices in _group_indices_by_value(header["high_bytes"][block_indices]):
        high_parts[indices, :size] = _gather_bytes(
            data, exception_starts[indices] + 1, size
        )
    blocks[block_indices, data[exception_starts]] |= (
        high_parts.view("<u4")[:, 0] << header["width"][block_indices]
    )
    blocks += header["minimum"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct nonzero value with the indices where it occurs."""
    return [
        (int(value), np.flatnonzero(values == value))
        for value in np.unique(values)
        if value
    ]


def _packed_end(header: np.ndarray) -> np.ndarray:
    return _HEADER.itemsize + header["width"].astype(np.int64) * _BYTES_PER_BIT


def _exception_bytes(header: np.ndarray) -> np.ndarray:
    return 1 + header["high_bytes"].astype(np.int64)


def _exception_offsets(
    header: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each exception, given its block index."""
    ordinals = (
        np.arange(len(block_indices)) - offsets(header["exceptions"])[block_indices]
    )
    return (starts + _packed_end(header))[block_indices] + ordinals * _exception_bytes(
        header
    )[block_indices]


def _gather_bytes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return (
        sliding_window_view(data, size)[starts]
        if len(starts)
        else np.empty((0, size), np.uint8)
    )


def _scatter_bytes(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    if len(starts):
        sliding_window_view(data, rows.shape[1], writeable=True)[starts] = rows


def _dtype_for_width(width: int) -> np.dtype:
    return np.dtype("<u2" if width <= 16 else "<u4")


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(
        blocks.astype(_dtype_for_width(width)).view(np.uint8), bitorder="little"
    ).reshape(blocks.size, -1)
    return np.packbits(bits[:, :width], bitorder="little").reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros(
        (len(packed) * BLOCK_IDS, 8 * _dtype_for_width(width).itemsize), np.uint8
    )
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return (
        np.packbits(bits, bitorder="little")
        .view(_dtype_for_width(width))
        .reshape(-1, BLOCK_IDS)
    )
