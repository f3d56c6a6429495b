"""Represent the words in a batch of texts as flat arrays for vectorized processing."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words:
    """A batch of texts split on ASCII whitespace and flattened in order.

    ``text_of`` holds each word's text index. Text ``i`` spans the words from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        self.values = tokens.flatten().filter(is_word)
        self.text_of = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def __len__(self) -> int:
        return len(self.values)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def local_codes(self) -> np.ndarray:
        """Integer codes that uniquely identify each (text, word) pair."""
        return self.text_of * len(self.vocabulary) + self.codes

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[self.text_of + 1] - np.arange(len(self))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(word_values, dtype=np.int64)])[self.offsets]
        )

    def maximum(self, word_values: np.ndarray) -> np.ndarray:
        """Return the maximum per-word value for each text, or 0 if it has no words."""
        max_values = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_values, self.text_of, word_values)
        return max_values

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span. Ends are exclusive."""
    overlap_counts = np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )
    return overlap_counts[:size] > 0
