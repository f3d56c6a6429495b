"""Near-duplicate detection with SimHash fingerprints and blocking keys from ``golay``.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Skewed keys are split into tiles
across tasks, and each task emits a spanning forest of its verified edges instead of all matching pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm import golay
from reelmart.llm.batches import (
    Columns,
    annotate,
    as_bytes,
    map_batches,
    rebatch_by_key,
)
from reelmart.llm.corpus import row_key, unique_column_name
from reelmart.operators.graphs import connected_components
from reelmart.operators.lookups import skew_aware_join, with_group_totals
from reelmart.sources.scratch import materialize, materialize_and_measure

SHINGLE_BATCH_SIZE = 60_000
MAX_PENDING_EDGES = 1_000_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Keys with over ``tile_size`` fingerprints are split across tasks without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tile_size: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(
                f"The keys find every pair only up to a distance of {golay.MAX_DISTANCE} bits."
            )
        if self.shingle_words < 1 or self.tile_size < 1:
            raise ValueError("Shingles and tiles cannot be empty.")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the lowest id in its group).

    A group is a connected component whose edges have a Hamming distance of at most ``max_distance``. Null
    texts and texts without words have fingerprint 0 and are matched normally. Rows with a null id are also
    matched, and a group with only null ids gets a null ``component_id``. Other columns are not returned.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    component_ids = _find_group_representatives(fingerprints, settings).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return skew_aware_join(
        fingerprints.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the lowest ``doc_id`` (nulls last)."""
    key_columns = [unique_column_name(docs, name) for name in ("key_high", "key_low")]
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, settings), settings
    ).filter("first = leader")
    representative_keys = representatives.select(
        "leader.key_high", "leader.key_low"
    ).toDF(*key_columns)
    representative_docs = docs.withColumns(dict(zip(key_columns, row_key()))).join(
        representative_keys, key_columns, "left_semi"
    )
    return representative_docs.dropDuplicates(key_columns).drop(*key_columns)


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Repeated shingles count each time, and a text shorter than
    ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + offset : start + offset + SHINGLE_BATCH_SIZE]
            for offset in range(width)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def hash_texts(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                simhash(text, settings.shingle_words, settings.seed)
                for text in as_bytes(texts)
            ]
        }

    keyed_docs = docs.select("doc_id", "text", *row_key()).toDF(
        "doc_id", "text", "key_high", "key_low"
    )
    return materialize(
        annotate(keyed_docs, hash_texts, "fingerprint long").drop("text")
    )


def _find_group_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and its group's representative (``leader``)."""
    doc_sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "key_high", "key_low"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(doc_sort_key).alias("first"))
    )
    components = connected_components(
        _build_edges(distinct_fingerprints.select("fingerprint"), settings)
    )
    joined = skew_aware_join(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    with_components = joined.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return with_group_totals(
        with_components, ["component"], F.min("first").alias("leader")
    )


def _build_edges(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as the full similarity graph."""
    keyed_fingerprints = map_batches(
        fingerprints,
        _generate_blocking_keys,
        "key long, fingerprint long, is_home boolean",
    )
    tiled = _tile_skewed_keys(keyed_fingerprints, settings.tile_size)
    sorted_blocks = tiled.repartition("key").sortWithinPartitions(
        "key", F.desc("is_home")
    )
    return map_batches(
        sorted_blocks,
        partial(_verify_candidate_pairs, max_distance=settings.max_distance),
        "node long, parent long",
    )


def _tile_skewed_keys(df: DataFrame, tile_size: int) -> DataFrame:
    """Hash the rows of each skewed key into shards, and assign a separate key to each pair of shards."""
    shard_counts = df.groupBy("key").agg(
        F.ceil(F.count("*") / tile_size).alias("shares")
    )
    skewed_keys, n_skewed_keys = materialize_and_measure(
        shard_counts.filter("shares > 1"), F.count("*")
    )
    if not n_skewed_keys:
        return df
    with_shard_counts = skew_aware_join(df, skewed_keys, ["key"]).fillna({"shares": 1})
    replicated = with_shard_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    shard = F.pmod(F.xxhash64("fingerprint"), "shares")
    tile_key = F.xxhash64("key", F.least(shard, "other"), F.greatest(shard, "other"))
    return replicated.select(
        F.when(F.col("shares") > 1, tile_key).otherwise(F.col("key")).alias("key"),
        *df.columns[1:],
    )


def _generate_blocking_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys, is_home = golay.compute_fuzzy_keys(
            fingerprints.view(np.uint64)
        )
        yield {
            "key": keys,
            "fingerprint": fingerprints[row_indices],
            "is_home": is_home,
        }


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Compare each ``is_home`` row with later rows of the same key, and connect the pairs within ``max_distance``."""
    for batch in rebatch_by_key(batches, "key"):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        left_rows = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        right_rows = np.searchsorted(keys, keys[left_rows], side="right") - 1
        edges, n_pending = [np.empty((2, 0), np.int64)], 0
        while (is_active := right_rows > left_rows).any():
            left_rows = left_rows[is_active]
            right_rows = right_rows[is_active]
            pairs = np.stack([fingerprints[left_rows], fingerprints[right_rows]])
            edges.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ]
            )
            right_rows = right_rows - 1
            n_pending = n_pending + edges[-1].shape[1]
            if n_pending > MAX_PENDING_EDGES:
                edges = [_spanning_forest(np.hstack(edges))]
                n_pending = 0
        yield dict(zip(("node", "parent"), _spanning_forest(np.hstack(edges))))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the lowest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    forest = np.stack([nodes, nodes[root]])
    return forest[:, forest[0] != forest[1]]
