"""Vectorised Simple-8b codec for word-aligned compression of unsigned integers.

The top four bits of a 64-bit word select how many equal-width slots the other sixty hold. Values
are stored plus one. Zero is an escape code for the next entry in a list of outliers, which would
otherwise force wide slots on adjacent values. Words never span blocks of `BLOCK_SIZE` values, and
an offset table locates each block's words and outliers. All blocks can therefore be packed at
once, and any range can be decoded independently.

Layout, little-endian: the number of values (8 bytes), the size of an outlier (8 bytes), a word
offset and an outlier offset for each block and for the end (4 bytes each), the words, the outliers.
"""

from __future__ import annotations

import struct
from collections.abc import Buffer

import numpy as np

from tallystar.llm import ragged

# Slots per word and bits per slot, for selectors 0 to 15.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_SIZE = 1024

_HEADER = struct.Struct("<QQ")
_SELECTOR_SHIFT = np.uint64(60)
# Separates blocks during packing. It is too wide to share a word with any other value.
_SENTINEL = np.iinfo(np.uint32).max


def encode(values: np.ndarray) -> bytes:
    """Pack an array of unsigned integers of up to 64 bits."""
    if values.dtype.kind != "u":
        raise TypeError(f"Only unsigned integers can be packed, not {values.dtype}")
    outlier_type = np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    outlier_idx = np.flatnonzero(
        values >= _choose_escape_threshold(values, outlier_type.itemsize)
    )
    n_blocks = -(-len(values) // BLOCK_SIZE)
    codes = np.full(n_blocks * BLOCK_SIZE, _SENTINEL, np.uint32)
    codes[: len(values)] = values.astype(np.uint32) + np.uint32(1)
    codes[outlier_idx] = 0
    padded = np.pad(
        codes.reshape(n_blocks, BLOCK_SIZE), ((0, 0), (0, 1)), constant_values=_SENTINEL
    ).ravel()

    selectors = _densest_selectors(padded)
    bounds = np.arange(n_blocks + 1)
    starts = _word_starts(padded, selectors, bounds[:-1] * (BLOCK_SIZE + 1))
    word_offsets = np.searchsorted(starts, bounds * (BLOCK_SIZE + 1))
    table = np.column_stack(
        [word_offsets, np.searchsorted(outlier_idx, bounds * BLOCK_SIZE)]
    )
    words = _pack(padded, starts, selectors[starts])
    arrays = (
        table.astype("<u4"),
        words.astype("<u8"),
        values[outlier_idx].astype(outlier_type),
    )
    header = _HEADER.pack(len(values), outlier_type.itemsize)
    return b"".join([header, *(array.tobytes() for array in arrays)])


def decode(data: Buffer, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in `[start, stop)`, unpacking only the blocks that contain them."""
    count, outlier_size = _HEADER.unpack_from(data)
    start, stop, _ = slice(start, stop).indices(count)
    table = np.frombuffer(
        data, "<u4", 2 * (-(-count // BLOCK_SIZE) + 1), _HEADER.size
    ).reshape(-1, 2)
    words_offset = _HEADER.size + table.nbytes
    words = np.frombuffer(data, "<u8", table[-1, 0], words_offset)
    outliers = np.frombuffer(
        data, f"<u{outlier_size}", table[-1, 1], words_offset + words.nbytes
    )

    start_offsets = table[start // BLOCK_SIZE]
    end_offsets = table[-(-stop // BLOCK_SIZE)]
    codes = _unpack(words[start_offsets[0] : end_offsets[0]])
    values = (codes - np.uint32(1)).astype(
        np.promote_types(np.uint32, outliers.dtype), copy=False
    )
    values[np.flatnonzero(codes == 0)] = outliers[start_offsets[1] : end_offsets[1]]
    return values[start % BLOCK_SIZE :][: max(stop - start, 0)]


def _choose_escape_threshold(values: np.ndarray, outlier_size: int) -> int:
    """Return the smallest value to escape, minimising encoded size for a uniform slot width."""

    def estimate_size(selector: int) -> float:
        n_outliers = np.count_nonzero(values >= (1 << int(BITS[selector])) - 1)
        return 8 * len(values) / SLOTS[selector] + outlier_size * n_outliers

    return (1 << int(BITS[min(range(2, 15), key=estimate_size)])) - 1


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    selectors = np.full(len(values), 15, np.uint8)
    window_or = values.copy()
    for selector in range(14, -1, -1):
        step = SLOTS[selector] - SLOTS[selector + 1]
        window_or[:-step] |= window_or[step:]
        fits = window_or < 1 << int(BITS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(
    values: np.ndarray, selectors: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Return each word's start index, advancing through all blocks one word per iteration."""
    is_start = np.zeros(len(values), bool)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SLOTS[selectors[cursors]]
        cursors = cursors[values[cursors] != _SENTINEL]
    return np.flatnonzero(is_start)


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in _nonzero_width_selectors(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(SLOTS[selector]):
            packed |= values[slot:][offsets].astype(np.uint64) << np.uint64(
                slot * BITS[selector]
            )
        words[word_idx] = packed
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = ragged.lengths_to_offsets(SLOTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for selector in _nonzero_width_selectors(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        packed = words[word_idx]
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for slot in range(SLOTS[selector]):
            values[slot:][offsets] = packed >> np.uint64(slot * BITS[selector]) & mask
    return values


def _nonzero_width_selectors(selectors: np.ndarray) -> np.ndarray:
    """Return the distinct selectors in use that have a nonzero slot width."""
    return np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS)
