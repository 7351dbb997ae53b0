"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010), with escapes.

Each 64-bit word has a selector in its top 4 bits and equal-width slots in the other 60, with the
first value in the lowest bits. A slot of all ones is an *escape*: its value is the next entry in a
separate array. An outlier therefore need not widen adjacent slots, and no value is too large to
encode.

Words never cross a boundary between blocks of ``BLOCK_SIZE`` values, and each block's offsets into
the words and escapes are stored. This allows independent, vectorized decoding of any block range.
"""

from typing import NamedTuple

import numpy as np

from corate.llm.batches import offsets

BLOCK_SIZE = 512
# Slots per word and bits per slot, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_VALUE = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)
PAYLOAD_BITS = 60

_MASKS = (np.uint64(1) << BITS_PER_VALUE) - np.uint64(1)


class EncodedArray(NamedTuple):
    """Simple-8b encoded values. Both offset arrays have one entry per block plus an end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(values: np.ndarray) -> EncodedArray:
    """Encode unsigned integers, zero-padding the last block."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    values = np.pad(values, (0, -len(values) % BLOCK_SIZE))
    candidate_selectors = _choose_selectors(values)
    word_starts = _find_word_starts(candidate_selectors)
    selectors = candidate_selectors[word_starts]
    shifts, masks = _slot_shifts_and_masks(selectors)
    payloads = np.bitwise_or.reduceat(np.minimum(values, masks) << shifts, word_starts)
    escape_indices = np.flatnonzero((values >= masks) & (masks > 0))
    block_starts = np.arange(0, len(values) + 1, BLOCK_SIZE)
    return EncodedArray(
        payloads | selectors.astype(np.uint64) << PAYLOAD_BITS,
        values[escape_indices],
        np.searchsorted(word_starts, block_starts),
        np.searchsorted(escape_indices, block_starts),
    )


def decode(encoded: EncodedArray, start: int, stop: int) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    shifts, masks = _slot_shifts_and_masks(selectors)
    values = np.repeat(words, VALUES_PER_WORD[selectors]) >> shifts & masks
    escapes = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    values[np.flatnonzero((values == masks) & (masks > 0))] = escapes
    return values[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _slot_shifts_and_masks(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and mask of every slot, given each word's selector."""
    counts = VALUES_PER_WORD[selectors]
    # A word has fewer than 256 slots, so the low byte of each index is enough.
    word_starts = np.repeat(offsets(counts)[:-1].astype(np.uint8), counts)
    slot_indices = np.arange(len(word_starts)).astype(np.uint8) - word_starts
    return slot_indices * np.repeat(BITS_PER_VALUE[selectors], counts), np.repeat(
        _MASKS[selectors], counts
    )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Choose the selector that minimizes bits per value for a word starting at each position.

    Each cost packs the bits per value (in sixteenths of a bit) above the 4-bit selector, so the
    best selector can be read from the low bits of the minimum cost.
    """
    infeasible_cost = np.iinfo(np.uint16).max
    min_costs = np.full(len(values), infeasible_cost, np.uint16)
    for selector, (count, mask) in enumerate(
        zip(VALUES_PER_WORD.tolist(), _MASKS.tolist())
    ):
        n_escapes = _forward_window_sums(values >= max(mask, 1), count)
        word_cost, escape_cost = (
            16 * (16 * bits // count) for bits in (64, 8 * values.itemsize)
        )
        if not mask:
            n_escapes = n_escapes > 0
            escape_cost = infeasible_cost - word_cost - selector
        costs = n_escapes * np.uint16(escape_cost) + np.uint16(word_cost + selector)
        costs.reshape(-1, BLOCK_SIZE)[:, BLOCK_SIZE - count + 1 :] = infeasible_cost
        np.minimum(min_costs, costs, out=min_costs)
    return (min_costs & 15).astype(np.uint8)


def _forward_window_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Count set flags in the window starting at each position. Requires ``window_size < 256``."""
    partial_sums = np.concatenate(
        [flags.view(np.uint8), np.zeros(2 * window_size, np.uint8)]
    )
    totals = np.zeros(len(flags), np.uint8)
    covered = 0
    width = 1
    while covered < window_size:
        if window_size & width:
            totals += partial_sums[covered : covered + len(flags)]
            covered += width
        partial_sums = partial_sums[:-width] + partial_sums[width:]
        width = 2 * width
    return totals


def _find_word_starts(candidate_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing through all blocks in lockstep."""
    is_word_start = np.zeros(len(candidate_selectors), bool)
    positions = np.arange(0, len(candidate_selectors), BLOCK_SIZE)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + VALUES_PER_WORD[candidate_selectors[positions]]
        positions = positions[positions % BLOCK_SIZE > 0]
    return np.flatnonzero(is_word_start)
