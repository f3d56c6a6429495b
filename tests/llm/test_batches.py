import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.batches import (
    MAX_SLICE_BYTES,
    annotate,
    compute_text_slices,
    rebatch_by_key,
)
from reelmart.llm.suffix_array import SuffixArray
from reelmart.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support.plans import get_physical_plan


def test_slices_cover_all_texts_with_at_most_one_oversized_text_each():
    texts = pa.array(
        ["a", "b" * 3 * MAX_SLICE_BYTES, None, "c" * 2 * MAX_SLICE_BYTES, "d"]
    )
    assert compute_text_slices(texts) == [slice(0, 1), slice(1, 3), slice(3, 5)]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
@settings(deadline=None)
def test_rebatch_does_not_split_keys_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for group in groups for key in group] == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_words_split_on_ascii_whitespace_only():
    words = Words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    expected = [(text or "").encode().split() for text in EDGE_CASE_TEXTS]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.encode() for word in words.values.to_pylist()] == [
        word for text in expected for word in text
    ]


@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
@settings(deadline=None)
def test_longest_match_agrees_with_brute_force(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]

    def common_prefix_length(a, b):
        return next(
            (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
            min(len(a), len(b)),
        )

    expected = [
        max((common_prefix_length(a, b) for b in suffixes if b is not a), default=0)
        for a in suffixes
    ]
    symbols = np.array([symbol for text in texts for symbol in text], np.int64)
    assert (
        SuffixArray(symbols, np.cumsum([0, *map(len, texts)])).longest_match.tolist()
        == expected
    )


def test_filter_on_annotated_column_evaluates_udf_once(spark):
    annotated = annotate(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        lambda texts: {"size": Words(texts).counts},
        "size long",
    )
    assert get_physical_plan(annotated.filter("size > 1")).count("ArrowEvalPython") == 1
