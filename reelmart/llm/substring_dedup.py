"""Corpus-wide exact substring deduplication using relative Lempel-Ziv parsing.

A window is a fixed number of consecutive words, and the corpus serves as its own reference. Parsing every
document against every reference block would be quadratic, so blocks are partitioned by content, and a segment
of text only needs comparing with the blocks that could contain one of its windows:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment*. Only anchors are counted, and most text is
   ruled out at this stage because its anchor is unique.
2. The remaining segments are grouped by anchor into reference blocks of bounded size. Each block is indexed
   with a suffix array, and each segment is greedily factorized against the rest of its block. Long factors
   are duplicates, and a separate check finds duplicate windows that cross factor boundaries.
3. Skewed anchors are salted across several blocks. These blocks compare 128-bit digests of their distinct
   windows, so cross-block duplicates are not missed.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelmart.llm.batches import (
    Columns,
    as_bytes,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from reelmart.llm.corpus import row_key
from reelmart.llm.suffix_array import SuffixArray
from reelmart.llm.words import Words, span_coverage_mask
from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.scratch import materialize

WINDOW_WORDS = 35
MAX_BUCKET_SEGMENTS = 512

_KEY_COLUMNS = ["key_high", "key_low"]
_SPAN_SCHEMA = "key_high long, key_low int, start int, end int"
_OUTPUT_COLUMNS = ("removed_spans", "n_words", "n_removed")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_bucket: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Words
    are compared exactly; whitespace is ignored when matching and preserved in the remaining text. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (maximal ranges of zero-based word
    indices, with exclusive ends).

    Null texts and texts shorter than a window are unchanged. Identical rows count as duplicates of each other.
    ``doc_id`` may be null or non-unique. ``max_bucket`` is the segment count above which an anchor is salted,
    and has no effect on the result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    input_docs = docs.drop(*_OUTPUT_COLUMNS).withColumn(
        "text", F.col("text").cast("string")
    )
    temp_names = (
        name if name == "text" else f"carried_{i}"
        for i, name in enumerate(input_docs.columns)
    )
    keyed_docs = input_docs.select("*", *row_key()).toDF(*temp_names, *_KEY_COLUMNS)

    # Both joins pass all columns through, so that they reuse a single shuffle of the documents.
    def join_spans(spans: DataFrame, *fields: str, how: str) -> DataFrame:
        return keyed_docs.join(
            spans.groupBy(*_KEY_COLUMNS).agg(
                F.collect_set(F.struct(*fields)).alias("spans")
            ),
            _KEY_COLUMNS,
            how,
        )

    candidates = _find_candidate_segments(
        keyed_docs.select(*_KEY_COLUMNS, "text"), window, max_bucket
    )
    segments = map_batches(
        join_spans(candidates, "start", "end", "bucket", "salted", how="inner"),
        _extract_segment_texts,
        f"{_SPAN_SCHEMA}, bucket long, salted boolean, text string",
    )
    docs_with_spans = join_spans(
        _find_duplicate_spans(segments, window), "start", "end", how="left"
    ).drop(*_KEY_COLUMNS)
    counts_schema = StructType.fromDDL("n_words long, n_removed long")
    return map_batches(
        docs_with_spans,
        _remove_spans_from_batches,
        StructType([*docs_with_spans.schema, *counts_schema]),
    ).toDF(*input_docs.columns, *_OUTPUT_COLUMNS)


def _find_candidate_segments(
    texts: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with the ``bucket`` that assigns each to a block."""
    schema = f"{_SPAN_SCHEMA}, anchor long, occurrences int"
    segments = materialize(
        map_batches(texts, partial(_find_segments, window=window), schema)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("count"))
        .filter("count > 1")
    )
    n_salts = F.ceil(F.col("count") / max_bucket)
    bucket = F.col("anchor").bitwiseXOR(
        F.pmod(F.xxhash64(*_KEY_COLUMNS, "start"), n_salts)
    )
    return skew_aware_join(segments, repeated_anchors, ["anchor"], "inner").withColumns(
        {"bucket": bucket, "salted": n_salts > 1}
    )


def _find_duplicate_spans(segments: DataFrame, window: int) -> DataFrame:
    """Return spans duplicated within a block and windows duplicated across blocks. The results may overlap."""
    blocks = segments.repartition("bucket").sortWithinPartitions("bucket")
    spans = map_batches(
        blocks,
        partial(_factorize_blocks, window=window),
        f"{_SPAN_SCHEMA}, digest binary",
    )
    # Each block emits a given digest at most once. Spans with a null digest are partitioned by document to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("key_high"))
    )
    return spans.withColumn("blocks", F.count("*").over(digest_window)).filter(
        "digest IS NULL OR blocks > 1"
    )


def _find_segments(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        window_starts = np.flatnonzero(words.remaining >= window)
        if not window_starts.size:
            continue
        ngram_hashes = _phrase_hashes(words, ngram_size := (window + 2) // 3)
        anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[window_starts]
        doc_indices = words.text_of[window_starts]
        is_run_start = np.concatenate(
            [
                [True],
                (anchors[1:] != anchors[:-1]) | (doc_indices[1:] != doc_indices[:-1]),
            ]
        )
        # Periodic text can keep the same anchor indefinitely, so long runs are also split.
        window_indices = np.arange(len(window_starts))
        first_windows = np.flatnonzero(
            (window_indices - np.maximum.accumulate(window_indices * is_run_start))
            % window
            == 0
        )
        start = window_starts[first_windows] - words.offsets[doc_indices[first_windows]]
        end = start + np.diff(first_windows, append=len(window_starts)) + window - 1
        # An anchor that persists after its n-gram leaves the window must recur, so the segment may contain a duplicate.
        anchor_recurs = (ngram_hashes[window_starts] == anchors) & ~np.roll(
            is_run_start, -1
        )
        anchor_columns = {
            "anchor": anchors[first_windows],
            "occurrences": 1 + np.logical_or.reduceat(anchor_recurs, first_windows),
        }
        yield {
            **_take_keys(batch, doc_indices[first_windows]),
            "start": start,
            "end": end,
            **anchor_columns,
        }


def _phrase_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` words, indexed by start position."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )[words.codes]
    hashes = np.zeros(len(words) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_segment_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit one row per candidate segment of a document, with its words joined by single spaces."""
    for batch in split_batches(batches):
        doc_indices = pc.list_parent_indices(batch["spans"])
        segments = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
        words = [text.split() for text in as_bytes(batch["text"].fill_null(""))]
        word_ranges = zip(
            *(
                column.to_numpy().tolist()
                for column in (doc_indices, segments["start"], segments["end"])
            )
        )
        yield {
            **_take_keys(batch, doc_indices),
            **dict(zip(segments.column_names, segments.columns)),
            "text": list(
                _nullify_extra_duplicates(
                    b" ".join(words[doc_index][start:end])
                    for doc_index, start, end in word_ranges
                )
            ),
        }


def _nullify_extra_duplicates(texts: Iterable[bytes]) -> Iterator[bytes | None]:
    """Null out each text after its second occurrence to reduce shuffle size. Two copies suffice to detect a duplicate."""
    counts = Counter()
    for text in texts:
        counts[text] += 1
        yield text if counts[text] <= 2 else None


def _factorize_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for segments in rebatch_by_key(batches, "bucket"):
        block = _ReferenceBlock(segments.filter(segments["text"].is_valid()), window)
        yield _exact_duplicate_factors(segments.filter(segments["text"].is_null()))
        yield _exact_duplicate_factors(block.copied_stretches())
        yield block.parsed_spans()
        yield block.salted_windows()


def _exact_duplicate_factors(duplicates: pa.RecordBatch) -> Columns:
    """Return each exact duplicate segment as a single factor covering the whole segment."""
    return {
        **dict(zip(duplicates.column_names, duplicates.columns)),
        "digest": pa.nulls(duplicates.num_rows),
    }


class _ReferenceBlock:
    """A suffix array index over the segments of one or more buckets. Identical segments are indexed once."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        self._stretches, self._window = segments, window
        encoded_texts = segments["text"].dictionary_encode()
        self._texts = encoded_texts.dictionary
        self._text_of_row = encoded_texts.indices.to_numpy()
        _, self._row_of_text, self._copies = np.unique(
            self._text_of_row, return_index=True, return_counts=True
        )
        self._words = Words(self._texts)
        self._index = SuffixArray(self._words.codes, self._words.offsets)

    def copied_stretches(self) -> pa.RecordBatch:
        return self._stretches.filter(self._copies[self._text_of_row] > 1)

    def parsed_spans(self) -> Columns:
        """Return the factors and boundary-crossing matches, at least a window long, of segments that occur once."""
        words = self._words
        match_lengths = self._index.longest_match
        factor_starts = _factorize_greedily(
            match_lengths, words, np.flatnonzero(self._copies == 1)
        )
        factor_ends = factor_starts + np.maximum(match_lengths[factor_starts], 1)
        crosses_boundary = span_coverage_mask(
            len(words),
            np.maximum(factor_starts, factor_ends - self._window) + 1,
            factor_ends,
        )
        # Skip a match that ends at the same position as the previous one, since it is already covered.
        crosses_boundary[1:] &= ~crosses_boundary[:-1] | (
            match_lengths[1:] >= match_lengths[:-1]
        )
        starts = np.concatenate([factor_starts, np.flatnonzero(crosses_boundary)])
        starts = starts[match_lengths[starts] >= self._window]
        return {
            **self._places(starts, match_lengths[starts]),
            "digest": pa.nulls(len(starts)),
        }

    def salted_windows(self) -> Columns:
        """Return one span and the digest for each distinct window whose anchor is salted across blocks."""
        words = self._words
        is_salted = self._stretches["salted"].to_numpy(zero_copy_only=False)[
            self._row_of_text
        ]
        is_first = (words.remaining >= self._window) & (
            self._index.common_prefix < self._window
        )
        starts = np.flatnonzero(is_salted[words.text_of] & is_first)
        text_indices = words.text_of[starts]
        texts = as_bytes(self._texts)
        byte_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(words.values).to_numpy() + 1)]
        )
        base_offsets = byte_offsets[words.offsets[text_indices]]
        byte_ranges = zip(
            text_indices.tolist(),
            byte_offsets[starts] - base_offsets,
            byte_offsets[starts + self._window] - base_offsets - 1,
        )
        digests = [
            xxh3_128_digest(texts[text_index][start:end])
            for text_index, start, end in byte_ranges
        ]
        return {**self._places(starts, self._window), "digest": digests}

    def _places(self, starts: np.ndarray, lengths: np.ndarray | int) -> Columns:
        """Map spans in the reference block to spans in their source documents."""
        text_indices = self._words.text_of[starts]
        row_indices = self._row_of_text[text_indices]
        start = (
            self._stretches["start"].to_numpy()[row_indices]
            + starts
            - self._words.offsets[text_indices]
        )
        return {
            **_take_keys(self._stretches, row_indices),
            "start": start,
            "end": start + lengths,
        }


def _factorize_greedily(
    longest_match: np.ndarray, words: Words, text_indices: np.ndarray
) -> np.ndarray:
    """Return the factor start positions for the given texts. Each factor is a longest match or one unmatched word."""
    positions = words.offsets[text_indices]
    ends = words.offsets[text_indices + 1]
    factor_starts = [positions]
    while positions.size:
        positions = positions + np.maximum(longest_match[positions], 1)
        positions, ends = positions[positions < ends], ends[positions < ends]
        factor_starts.append(positions)
    return np.concatenate(factor_starts)


def _remove_spans_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches):
        texts = as_bytes(batch["text"])
        merged_spans = [
            _merge_spans(raw_spans or []) for raw_spans in batch["spans"].to_pylist()
        ]
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "text": [
                _remove_spans(text, doc_spans) if doc_spans else text
                for text, doc_spans in zip(texts, merged_spans)
            ],
            "spans": merged_spans,
            "n_words": Words(batch["text"]).counts,
            "n_removed": [
                sum(end - start for start, end in doc_spans)
                for doc_spans in merged_spans
            ],
        }


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_offsets[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _take_keys(batch: pa.RecordBatch, row_indices: np.ndarray | pa.Array) -> Columns:
    return {name: batch[name].take(row_indices) for name in _KEY_COLUMNS}
