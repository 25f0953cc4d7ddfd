"""Simple-8b, the word-aligned integer encoding from Anh and Moffat, "Index compression using 64-bit
words" (2010).

The top four bits of each word are a selector specifying how many values are packed into the other
60, starting from the least significant bits. Words never span blocks of ``BLOCK_VALUES`` values, so
encoding is vectorized across blocks and each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector. Selector 0 escapes a value that is
# negative or wider than 60 bits. Its payload is that value's index in a separate array.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 0
_PAYLOAD_BITS = 60


class PackedBlocks(NamedTuple):
    """Encoded values. Block ``n`` is ``words[block_offsets[n]:block_offsets[n + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> PackedBlocks:
    """Encode 64-bit integers, greedily packing as many consecutive values as fit into each word."""
    values = values.astype(np.int64)
    bits = values.view(np.uint64)
    best_selectors = _choose_selectors(bits)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]

    escape_positions = starts[selectors == ESCAPE]
    escapes = values[escape_positions]
    bits[escape_positions] = np.arange(len(escape_positions))
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        slots = range(COUNTS[selector])
        words[word_indices] |= sum(
            bits[offsets + slot] << slot * WIDTHS[selector] for slot in slots
        )
    block_starts = np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    return PackedBlocks(words, np.searchsorted(starts, block_starts), escapes)


def decode(packed: PackedBlocks, start: int, stop: int) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    first_block, start_offset = divmod(start, BLOCK_VALUES)
    low, high = packed.block_offsets[[first_block, -(-stop // BLOCK_VALUES)]]
    words = packed.words[low:high]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        mask = selectors == selector
        width = WIDTHS[selector]
        offsets = starts[mask]
        payload = words[mask].view(np.int64)
        for slot in range(COUNTS[selector]):
            values[offsets + slot] = (payload >> slot * width) & (2**width - 1)
    escape_positions = starts[selectors == ESCAPE]
    values[escape_positions] = packed.escapes[values[escape_positions]]
    return values[start_offset : start_offset + stop - start]


def _choose_selectors(bits: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within its block."""
    num_blocks = -(-len(bits) // BLOCK_VALUES)
    overflow_width = _PAYLOAD_BITS + 1
    widths = np.full(num_blocks * BLOCK_VALUES, overflow_width, np.uint8)
    bit_lengths = np.minimum(np.frexp(bits)[1], _PAYLOAD_BITS)
    widths[: len(bits)] = np.where(bits >> _PAYLOAD_BITS, overflow_width, bit_lengths)
    padding = np.full((num_blocks, COUNTS.max()), overflow_width, np.uint8)
    max_widths = np.hstack([widths.reshape(num_blocks, BLOCK_VALUES), padding])

    # If a value count fits, so do all smaller counts, so the number that fit identifies the selector.
    fit_counts = np.zeros((num_blocks, BLOCK_VALUES), np.uint8)
    window_size = 1
    for selector in range(len(COUNTS) - 1, ESCAPE, -1):
        shift = COUNTS[selector] - window_size
        window_size = COUNTS[selector]
        max_widths = np.maximum(
            max_widths[:, : max_widths.shape[1] - shift], max_widths[:, shift:]
        )
        fit_counts += max_widths[:, :BLOCK_VALUES] <= WIDTHS[selector]
    return (len(COUNTS) - fit_counts.ravel()[: len(bits)]) % len(COUNTS)


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a vectorized scan across all blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    block_ends = np.minimum(positions + BLOCK_VALUES, len(selectors))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        in_bounds = positions < block_ends
        positions = positions[in_bounds]
        block_ends = block_ends[in_bounds]
    return np.flatnonzero(is_word_start)
