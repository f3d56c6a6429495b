"""Structural text statistics that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.batches import as_bytes, get_byte_buffer
from reelmart.llm.words import Words

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:'\"()-",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+=@^_~`",
    "markup_share": "|<>[]{}/\\",
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    *_BYTE_CLASSES,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in ``STATISTICS``. Empty texts get all zeros."""
    words = Words(texts)
    word_denominator = np.maximum(words.counts, 1)
    _, first_indices, occurrences = np.unique(
        words.local_codes, return_index=True, return_counts=True
    )
    term_frequencies = np.zeros(len(words), np.int64)
    term_frequencies[first_indices] = occurrences
    n_lines, n_distinct_lines = (
        np.array([_count_lines(text) for text in as_bytes(texts)]).reshape(-1, 2).T
    )
    columns = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            words.total(pc.utf8_length(words.values).to_numpy()) / word_denominator
        ),
        "log_line_length": np.log1p(words.counts / np.maximum(n_lines, 1)),
        "distinct_word_share": words.total(term_frequencies > 0) / word_denominator,
        "top_word_share": np.maximum(words.maximum(term_frequencies) - 1, 0)
        / word_denominator,
        "doubled_word_share": words.total(np.diff(words.local_codes, prepend=-1) == 0)
        / word_denominator,
        "repeated_triple_share": _count_repeated_trigrams(words) / word_denominator,
        "repeated_line_share": (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
        **_byte_class_shares(texts),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _count_repeated_trigrams(words: Words) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram."""
    starts = np.flatnonzero(words.remaining >= 3)
    codes = words.local_codes.astype(np.uint64)
    trigram_hashes = (
        codes[starts] * _HASH_MULTIPLIER + codes[starts + 1]
    ) * _HASH_MULTIPLIER + codes[starts + 2]
    sort_order = np.argsort(trigram_hashes)
    duplicate_indices = sort_order[1:][np.diff(trigram_hashes[sort_order]) == 0]
    return np.bincount(
        words.text_of[starts[duplicate_indices]], minlength=len(words.counts)
    )


def _byte_class_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_byte_buffer(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(chars.encode())] = class_id
    byte_classes = class_lookup[data]
    byte_lengths = np.maximum(np.diff(offsets), 1)
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets)
        )
        / byte_lengths
        for class_id, name in enumerate(_BYTE_CLASSES, start=1)
    }
