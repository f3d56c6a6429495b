"""Repetition-based document quality rules, computed with a word-level suffix array.

Intervals of the longest common prefix (LCP) array correspond to repeats in a text. The innermost interval
containing a suffix gives the longest repeat starting at that word, which is maximal unless it is contained in
the repeat starting one word earlier. The rules limit the total coverage of the maximal repeats and the length
of the longest, regardless of their period. Documents are evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, annotate, as_bytes
from reelmart.llm.suffix_array import SuffixArray
from reelmart.llm.words import Words, span_coverage_mask

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_passage_words long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Rule thresholds, with lengths in words. A *phrase* is a short repeat (common in prose), a *passage* a long one."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_passage_percent: int = 30
    max_repeat_words: int = 200


def apply_quality_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and, for rejected documents, the first ``failed_rule``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_passage_words``: words inside a repeated phrase or passage, including its
      first occurrence;
    - ``longest_repeat``: length of the longest repeat, whose occurrences may overlap;
    - ``base_failed``: the text is too short or exceeds the repeated phrase limit.

    A value exactly at a limit passes. Null and empty texts get 0 for every metric and fail as too short.
    """
    word_count = F.col("n_words")
    too_short = word_count < limits.min_words
    too_many_phrases = (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * word_count
    )
    failed_rule = (
        F.when(too_short, "too_short")
        .when(too_many_phrases, "repeated_phrases")
        .when(
            100 * F.col("n_passage_words") > limits.max_passage_percent * word_count,
            "repeated_passages",
        )
        .when(F.col("longest_repeat") > limits.max_repeat_words, "long_repeat")
    )
    result_columns = {
        "base_failed": too_short | too_many_phrases,
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return annotate(
        docs, partial(_compute_metrics, limits=limits), _METRICS_SCHEMA
    ).withColumns(result_columns)


def _compute_metrics(texts: pa.Array, limits: RepetitionLimits) -> Columns:
    words, raw_texts = Words(texts), as_bytes(texts)
    repeat_lengths = SuffixArray(words.local_codes, words.offsets).longest_match
    maximal_starts = np.flatnonzero(np.diff(repeat_lengths, prepend=0) >= 0)

    def count_words_in_repeats(min_length: int) -> np.ndarray:
        starts = maximal_starts[repeat_lengths[maximal_starts] >= min_length]
        return words.total(
            span_coverage_mask(len(words), starts, starts + repeat_lengths[starts])
        )

    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.values).to_numpy()),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": count_words_in_repeats(limits.phrase_words),
        "n_passage_words": count_words_in_repeats(limits.passage_words),
        "longest_repeat": words.maximum(repeat_lengths),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
