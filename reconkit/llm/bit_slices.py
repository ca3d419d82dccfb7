"""Bit-sliced Hamming distance search, comparing one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the 64
fingerprints in block ``w``, one per lane. One XOR per plane flags the lanes that differ from the
probe, and bit-sliced counters accumulate the mismatches for all lanes in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reconkit.llm.arrays import expand_ranges, slice_by_budget

_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words along the last axis. Inverse of ``unpack_bits``."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    return pack_bits(unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``(i, j)`` within Hamming distance ``radius``.

    Only candidates with ``starts[i] <= j < stops[i]`` are compared.
    """
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // 64
    block_counts = np.where(starts < stops, (stops + 63) // 64 - first_blocks, 0)
    for batch in slice_by_budget(block_counts, _BLOCKS_PER_BATCH):
        probes, blocks = expand_ranges(first_blocks[batch], block_counts[batch])
        probes += batch.start
        below_start, below_stop = (
            _LOW_LANE_MASKS.take(bound[probes] - 64 * blocks, mode="clip")
            for bound in (starts, stops)
        )
        lane_masks = below_stop & ~below_start
        matched, lane_masks = find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield probes[matched[match_idx]], 64 * blocks[matched[match_idx]] + lane_idx


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return matching probe indices and masks.

    Counters are initialised to overflow at ``radius + 1`` mismatches, which masks out the lane.
    Once all lanes of a block are masked out, it is pruned and its remaining planes are skipped.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [lane_masks * (initial_count >> bit & 1) for bit in range(counter_bits)]
    probe_indices = np.arange(len(probes))
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
            )
            # A carry-save adder consumes two planes and propagates a single carry.
            half_sum = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ half_sum,
                diff_a & diff_b | counters[0] & half_sum,
            )
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probe_indices, probes, blocks, lane_masks, *counters = (
            values[active]
            for values in (probe_indices, probes, blocks, lane_masks, *counters)
        )
    return probe_indices, lane_masks
