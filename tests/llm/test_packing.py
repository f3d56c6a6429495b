import os
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm import jobs
from reelmart.llm.packing import PackingSettings, assemble_sequences, pack_documents
from reelmart.llm.tokenizing import Vocabulary, pack_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import make_df, collect_records

PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "Word",
    "'s",
    ",",
    ".",
    "12",
    "é",
    "…",
    " ",
    " ",
    "　",
    "\x1f",
    "<|endoftext|>",
]


@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), max_size=5))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, token_ids, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())) == [
        pack_ids(token_ids(text)) for text in texts
    ]


def test_tokenizer_with_normalizer_encodes_full_texts(vocabulary):
    normalizing_vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer = Tokenizer.from_str(normalizing_vocabulary.definition)
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert normalizing_vocabulary.encode(pa.array(texts)) == expected


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


def test_packs_every_token_exactly_once_with_minimal_padding(
    spark, tmp_path, token_ids, small_batches
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, seed * 37 % 700) for seed in range(300)),
    ]
    pieces = collect_records(jobs.packed_pieces(spark, write_corpus(tmp_path, texts)))
    tokens_by_doc = {
        doc_id: [*token_ids(text), 0] for doc_id, text, *_ in make_document_rows(texts)
    }
    doc_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(tokens),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            pack_ids(tokens[piece["start"] : doc_offsets[piece["doc_id"]]])
        )
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) == 1024
    assert lengths.total() > 0.99 * 1024 * len(lengths)


def test_packing_uses_best_fit_and_emits_fullest_window(spark, vocabulary):
    # Each " a" is one token, and the end-of-document token adds one more.
    rows = [
        (doc_id, " a" * (n_tokens - 1))
        for doc_id, n_tokens in enumerate([5, 7, 2, 6, 4, 5])
    ]
    docs = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    sequences = defaultdict(list)
    for piece in collect_records(
        pack_documents(
            docs, vocabulary, PackingSettings(10, open_windows=2, max_gap=10)
        )
    ):
        sequences[piece["sequence_id"]].append(piece["doc_id"])
    assert [sequences[sequence_id] for sequence_id in sorted(sequences)] == [
        [1, 2],
        [3, 4],
        [0, 5],
    ]


def test_merges_partial_sequences_across_partitions_even_if_no_two_fit_together(
    spark, vocabulary, small_batches
):
    docs = make_documents_df(spark, [" a" * 32] * 90).repartition(20)
    lengths = sequence_lengths(
        collect_records(
            pack_documents(docs, vocabulary, PackingSettings(64, 3, max_gap=2))
        )
    )
    assert lengths.total() == 90 * 33
    assert sum(length < 62 for length in lengths.values()) <= 2


def test_packs_duplicate_rows_and_rows_with_null_ids(spark, vocabulary):
    docs = make_df(
        spark, "doc_id long, text string", [(1, " a a"), (1, " a a"), (None, None)]
    )
    pieces_df = pack_documents(
        with_conflicting_columns(docs, "start", "ids", "merge_group"), vocabulary
    )
    assert Counter(
        (piece["doc_id"], piece["length"]) for piece in collect_records(pieces_df)
    ) == {(1, 3): 2, (None, 1): 1}


@pytest.mark.parametrize(
    ("words", "width"), [(5, 16), (6, 8)], ids=["padded", "power of two"]
)
def test_sequences_are_assembled_from_their_pieces(
    spark, vocabulary, token_ids, words, width
):
    packing_settings = PackingSettings(16, end_id=9)
    pieces_df = pack_documents(
        make_documents_df(spark, [" a" * words, None]), vocabulary, packing_settings
    )
    (sequence,) = collect_records(assemble_sequences(pieces_df, packing_settings))
    assert sequence["ids"] == pack_ids(token_ids(" a" * words) + [9] * (width - words))
    assert (sequence["n_tokens"], sequence["piece_offsets"]) == (
        words + 2,
        [0, words + 1],
    )
