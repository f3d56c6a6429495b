"""A word-level suffix array and longest common prefix (LCP) array for one batch of texts."""

import numpy as np


class SuffixArray:
    """LCP and longest-match lengths for every suffix. Matches never extend past the end of a text.

    ``symbols`` are non-negative integers, and text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``.
    Both attributes have one entry per symbol:

    - ``common_prefix``: the LCP length of this suffix and its predecessor in sorted order;
    - ``longest_match``: the length of the longest sequence starting at this position that also occurs at
      another. This is the depth of the innermost LCP interval containing the suffix.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        terminators = -1 - np.arange(len(offsets) - 1)
        sequence = np.insert(symbols, offsets[1:], terminators)
        suffix_array = sort_suffixes(sequence)
        lcp_prev = _compute_lcp(sequence, suffix_array)
        lcp_next = np.zeros_like(lcp_prev)
        lcp_next[suffix_array[:-1]] = lcp_prev[suffix_array[1:]]
        is_symbol = sequence >= 0
        self.common_prefix = lcp_prev[is_symbol]
        self.longest_match = np.maximum(lcp_prev, lcp_next)[is_symbol]


def sort_suffixes(sequence: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied, following Larsson and Sadakane,
    "Faster Suffix Sorting" (2007). In prose, few ties remain after the second pass.
    """
    size = len(sequence)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied_indices = np.arange(size)
    keys = sequence
    prefix_length = 1
    while tied_indices.size:
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_indices][sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_indices] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied_indices, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _compute_lcp(sequence: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, indexed by text position.

    Only left-maximal matches are compared directly; the rest are derived from the match one position
    earlier (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    positions = np.arange(len(sequence))
    match_end = positions.copy()
    suffixes, predecessors = suffix_array[1:], suffix_array[:-1]
    is_left_maximal = sequence[suffixes - 1] != sequence[predecessors - 1]
    suffixes, predecessors, match_length = (
        suffixes[is_left_maximal],
        predecessors[is_left_maximal],
        0,
    )
    while suffixes.size:
        offsets = match_length + np.arange(
            max(1, min(match_length // 2, len(sequence) // suffixes.size))
        )
        suffix_symbols, predecessor_symbols = (
            sequence.take(starts[:, None] + offsets, mode="clip")
            for starts in (suffixes, predecessors)
        )
        mismatches = suffix_symbols != predecessor_symbols
        has_mismatch = mismatches.any(axis=1)
        match_end[suffixes[has_mismatch]] += match_length + mismatches[
            has_mismatch
        ].argmax(axis=1)
        suffixes, predecessors, match_length = (
            suffixes[~has_mismatch],
            predecessors[~has_mismatch],
            match_length + len(offsets),
        )
    return np.maximum.accumulate(match_end) - positions
