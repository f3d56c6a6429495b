from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmart.llm import golay, jobs
from reelmart.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import to_multiset, make_df, collect_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(texts, distance=3):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text, *_ in make_document_rows(texts)
    }
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= distance and component_ids[left] != component_ids[right]:
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def make_near_duplicate_chains():
    """Return shuffled texts that form chains in which each text differs from the previous one by a single word."""
    rng, texts = Random(1), []
    for seed in range(4):
        words = generate_text(seed, 500).split()
        for step in range(30):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


def test_golay_code_is_perfect_and_corrects_three_errors():
    indices = golay.decode(np.arange(1 << golay.SEGMENT_BITS, dtype=np.int32))
    assert set(np.bincount(indices).tolist()) == {1 + 23 + 253 + 1771}
    assert np.bitwise_count(np.flatnonzero(indices == 0)).max() == 3


@pytest.mark.parametrize(
    "fingerprint", [0, 2**64 - 1, 0x9D2C_5680_EFC6_0001, 0x1234_5678_9ABC_DEF0]
)
def test_every_fingerprint_within_hamming_distance_three_matches_a_home_key(
    fingerprint,
):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    row_indices, keys, is_home = golay.compute_fuzzy_keys(
        np.array(error_masks, np.uint64) ^ np.uint64(fingerprint)
    )
    home_keys = keys[is_home & (row_indices == 0)]
    assert len(home_keys) == 8
    assert len(set(row_indices[np.isin(keys, home_keys)].tolist())) == len(error_masks)


def test_long_text_is_hashed_without_truncation():
    text = generate_text(0, 70_000)
    assert simhash(text.encode(), 3, 42) % 2**64 == reference_simhash(text)


def test_groups_match_brute_force(spark, tmp_path):
    texts = [
        *make_near_duplicate_chains(),
        *EDGE_CASE_TEXTS,
        "ONE",
        *(generate_text(seed % 20, 40) for seed in range(50)),
    ]
    expected = brute_force_groups(texts)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    assert (
        sorted(
            collect_tuples(jobs.near_duplicates(spark, write_corpus(tmp_path, texts)))
        )
        == expected
    )


def test_tiling_hot_keys_preserves_cross_tile_matches(spark, small_batches):
    texts = make_near_duplicate_chains()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimHashSettings(max_distance=2, tile_size=3)
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in brute_force_groups(texts, distance=2)
    ]
    assert (
        sorted(collect_tuples(groups_df.select("doc_id", "component_id"))) == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first.upper()),
        (None, first),
        (5, second),
        (None, third),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), "fingerprint", "key_high"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == dict.fromkeys(
        [(5, first), (5, second), (None, third), (3, None)], 1
    )


def test_rejects_max_distance_above_three_bits():
    with pytest.raises(ValueError, match="3 bits"):
        SimHashSettings(max_distance=4)
