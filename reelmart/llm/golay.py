"""Blocking keys for matching 64-bit fingerprints within a Hamming distance of three.

The perfect (23, 12) Golay code maps every 23-bit segment to the unique codeword within three bits of it, which
has a 12-bit index. Decoding a segment and its 23 one-bit neighbours gives one or six distinct indices.

Three bit errors leave one 16-bit quarter of a fingerprint intact, and at most one error in one of two segments
taken from the other 48 bits. A key combines a quarter with a codeword index of such a segment. So for two matching
fingerprints, each has a *home* key (decoded from its unmodified segment) that is among the keys of the other.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
SEGMENT_BITS = 23
INDEX_BITS = 12
QUARTER_BITS = 16

_CHECK_BITS = SEGMENT_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def decode(segments: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each segment."""
    return (
        segments ^ _build_error_pattern_table()[_compute_syndromes(segments)]
    ) >> _CHECK_BITS


def compute_fuzzy_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocking keys of unsigned fingerprints as parallel arrays: row index, key and home-key flag."""
    parts = []
    for table_id in range(8):
        quarter, half = divmod(table_id, 2)
        quarter_values = _extract_bits(
            fingerprints, quarter * QUARTER_BITS, QUARTER_BITS
        )
        segments = _extract_bits(
            fingerprints,
            (quarter + 1) * QUARTER_BITS + half * SEGMENT_BITS,
            SEGMENT_BITS,
        )
        deltas = _build_index_delta_table()[_compute_syndromes(segments)]
        rows, cols = np.nonzero(deltas >= 0)
        home_keys = (table_id << QUARTER_BITS | quarter_values) << INDEX_BITS | decode(
            segments
        )
        parts.append((rows, home_keys[rows] ^ deltas[rows, cols], cols == 0))
    return tuple(map(np.concatenate, zip(*parts)))


def _extract_bits(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    """Extract ``width`` bits from ``offset`` upward, wrapping around after the most significant bit."""
    rotated = fingerprints >> np.uint64(offset % 64) | fingerprints << np.uint64(
        -offset % 64
    )
    return rotated.view(np.int64) & ((1 << width) - 1)


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment's syndrome: the remainder of its polynomial division by the generator."""
    for bit in range(SEGMENT_BITS - 1, _CHECK_BITS - 1, -1):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return segments


@cache
def _build_error_pattern_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        bits
        for weight in range(4)
        for bits in combinations(range(SEGMENT_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]


@cache
def _build_index_delta_table() -> np.ndarray:
    """Map each syndrome to the XOR deltas between the indices of a segment and its neighbours, padded with -1.

    The code is linear, so the deltas depend only on the syndrome. The first delta is always 0.
    """
    flip_masks = np.array([0, *(1 << bit for bit in range(SEGMENT_BITS))])
    deltas = np.full((1 << _CHECK_BITS, 6), -1)
    for syndrome, indices in enumerate(
        decode(_build_error_pattern_table()[:, None] ^ flip_masks).tolist()
    ):
        distinct_indices = sorted(set(indices))
        deltas[syndrome, : len(distinct_indices)] = distinct_indices
    return deltas
