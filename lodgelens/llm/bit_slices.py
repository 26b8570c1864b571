"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time using vertical counters."""

from __future__ import annotations

import numpy as np

FINGERPRINT_BITS = 64
LANES = 64
EARLY_EXIT_INTERVAL = 8

_ALL_ONES_MASK = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where bit j of `planes[i, b]` is bit i of fingerprint 64 * b + j."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each probe, return a mask of the lanes in its block that are set in `lane_masks` and within `radius` bits.

    Each lane's counter is bit-sliced across several words and initialised to overflow once the Hamming distance
    exceeds `radius`. A carry-save adder processes two planes at once. A block exits early when all its lanes overflow.
    """
    counter_width = max(1, radius.bit_length())
    initial_count = 2**counter_width - 1 - radius
    counters = np.array(
        [
            np.full(
                len(probes),
                _ALL_ONES_MASK if initial_count >> digit & 1 else 0,
                np.uint64,
            )
            for digit in range(counter_width)
        ]
    )
    result = np.zeros_like(lane_masks)
    pending = np.arange(len(probes))
    for plane in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[bit, blocks] ^ (probes >> bit & 1) * _ALL_ONES_MASK
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % EARLY_EXIT_INTERVAL == 0:
            active = lane_masks != 0
            pending, probes, blocks, lane_masks = (
                pending[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    result[pending] = lane_masks
    return result


def find_near_pairs(
    fingerprints: np.ndarray, start_indices: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices i and j of fingerprint pairs within Hamming distance `radius`, for `start_indices[i]` <= j < i."""
    rows = np.flatnonzero(start_indices < np.arange(len(start_indices)))
    block_counts = (rows - 1) // LANES - start_indices[rows] // LANES + 1
    rows = np.repeat(rows, block_counts)
    blocks = (
        start_indices[rows] // LANES
        + np.arange(len(rows))
        - np.repeat(np.cumsum(block_counts) - block_counts, block_counts)
    )
    skipped_below = np.maximum(start_indices[rows] - blocks * LANES, 0).astype(
        np.uint64
    )
    skipped_above = np.maximum((blocks + 1) * LANES - rows, 0).astype(np.uint64)
    lane_masks = (_ALL_ONES_MASK << skipped_below) & (_ALL_ONES_MASK >> skipped_above)
    match_masks = match_lanes_within_radius(
        to_bit_planes(fingerprints), fingerprints[rows], blocks, lane_masks, radius
    )
    hits, hit_lanes = np.nonzero(_unpack_bits(match_masks))
    return rows[hits], blocks[hits] * LANES + hit_lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
