"""I-Match fingerprints with randomised lexicons, implemented with built-in DataFrame functions only.

I-Match (Chowdhury et al., 2002) hashes the sorted distinct terms of a document that lie in a band of inverse
document frequency (IDF), so that stop words and typos do not change the hash. Kolcz et al. (2004) add hashes over
random subsets of that lexicon, some of which are unaffected by an edit. Here the subsets halve in size at each step:
large ones match only for near-duplicates, while small ones also match for partially overlapping texts, so the number
of matching hashes measures similarity.

The minimum document frequency is a fraction of all documents, so the lexicon does not grow with the corpus. A lexicon
within the size limit is inlined in the expression, and fingerprinting needs no shuffle; a larger one is joined.
Exact duplicates and large near-duplicate clusters count as one document, or their terms would look like stop words.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import (
    columns_except,
    unique_column_name,
    text_or_empty,
    bind_once,
)
from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.scratch import materialize, materialize_and_measure

MAX_INLINE_TERMS = 200_000
TERMS_PER_BUCKET = 4
# Size of the digest bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 18
# Minimum fraction of the distinct texts for a group of near-duplicates to count as a cluster.
CLUSTER_MIN_SHARE = 0.01
CLUSTER_MIN_SIMILARITY = 0.5
# Only part of a cluster shares any given sketch, so candidate sketches use a lower threshold.
SKETCH_SHARE = CLUSTER_MIN_SHARE / 4
SKETCHES_PER_TEXT = 8
TERMS_PER_SKETCH = 3


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for ``chains`` series of ``halvings`` subsets. Each chain rehashes terms and filters on one bit per step.

    A text with fewer than ``min_terms`` terms in the lexicon, or with lexicon coverage below ``min_coverage``, gets
    additional chains over all its terms, since its lexicon terms alone are not representative.
    """

    chains: int = 12
    halvings: int = 16
    min_terms: int = 5
    min_coverage: float = 1 / 3

    def __post_init__(self):
        if self.chains < 1 or not 1 <= self.halvings <= 31:
            raise ValueError(
                "A fingerprint needs at least one chain, of 1 to 31 halvings."
            )


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms in the IDF band, as a table with a ``term`` column and, if small enough, as a tuple."""

    table: DataFrame
    inline: tuple[int, ...] | None


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 2.5,
    max_idf: float = 7.5,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ``ln(distinct texts / distinct texts with the term)``, lies in the band.

    A near-duplicate cluster counts as one text with the terms of all its members. Every text is compared with the core
    (majority terms) of each candidate cluster, and the exact match count decides whether the cluster qualifies. The
    lexicon has at most ``exp(max_idf)`` times as many terms as the average text.
    """
    texts, distinct_count = _deduplicate_texts(docs)
    cores = _find_cluster_cores(texts, distinct_count)
    clustered = _tokenize_texts(texts).withColumn(
        "core", F.explode(F.array(_find_matching_core(F.col("terms"), cores)))
    )
    # Append a null sentinel term to every text so the same aggregation also counts the texts.
    occurrences = clustered.select(
        "core",
        F.explode(F.array_append("terms", F.lit(None).cast("long"))).alias("term"),
    )
    term_counts = materialize(occurrences.groupBy("core", "term").count())
    texts_per_core = dict(
        term_counts.filter("term IS NULL").select("core", "count").collect()
    )
    min_cluster_size = max(2, CLUSTER_MIN_SHARE * sum(texts_per_core.values()))
    cluster_ids = [
        core
        for core, count in texts_per_core.items()
        if core is not None and count >= min_cluster_size
    ]
    doc_count = sum(
        1 if core in cluster_ids else count for core, count in texts_per_core.items()
    )
    doc_frequency = F.sum(
        F.when(F.col("core").isin(cluster_ids), 1).otherwise(F.col("count"))
    ).alias("count")
    frequencies = (
        term_counts.filter("term IS NOT NULL").groupBy("term").agg(doc_frequency)
    )
    in_band = F.col("count").between(
        doc_count * math.exp(-max_idf), doc_count * math.exp(-min_idf)
    )
    table, size = materialize_and_measure(
        frequencies.filter(in_band).select("term"), F.count("*")
    )
    return Lexicon(
        table,
        (
            tuple(term for (term,) in table.collect())
            if size <= max_inline_terms
            else None
        ),
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lexicon,
    settings: IMatchSettings = IMatchSettings(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column of colon-separated hexadecimal hashes, starting with the full-lexicon hash.

    For texts with fewer than ``min_terms`` lexicon terms, the first hash covers all terms to keep them distinct.
    A subset with none of a text's terms produces an empty field. Terms are lower-cased runs of letters and
    digits; order, case, repetition and punctuation are ignored. All texts without terms, including null and
    empty ones, have the same fingerprint.
    """
    if lexicon.inline is None:
        return _fingerprint_by_join(docs, lexicon.table, settings, text, output)
    terms_col = unique_column_name(docs, "terms")
    lexicon_terms = F.filter(
        terms_col, lambda term: _in_hash_table(term, lexicon.inline)
    )
    # The explode generator stops Spark from tokenizing the text again for each reference to its terms.
    tokenized = docs.withColumn(terms_col, F.explode(F.array(_hash_terms(text))))
    return tokenized.select(
        *columns_except(docs, [output]),
        _compute_fingerprint(lexicon_terms, F.col(terms_col), settings).alias(output),
    )


def estimate_similarity(
    left: Column, right: Column, settings: IMatchSettings = IMatchSettings()
) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms. Identical fingerprints return 1.

    Subset hashes match from the halving that drops the last differing term until the one that drops the last common
    term. At similarity J these are ``log2(1 / (1 - J))`` halvings apart on average, regardless of text length,
    provided the chains are long enough to exhaust the terms.

    If both texts have chains over all their terms, those are used. Only chains of the same type are compared.
    """
    num_subsets = settings.chains * settings.halvings
    hashes = F.split(left, ":"), F.split(right, ":")
    matches = F.zip_with(*hashes, lambda x, y: (x == y) & (x != ""))
    comparable_matches = F.slice(
        matches, F.least(*map(F.array_size, hashes)) - num_subsets + 1, num_subsets
    )
    matches_per_chain = (
        F.array_size(F.array_remove(comparable_matches, False)) / settings.chains
    )
    return F.when(left == right, 1.0).otherwise(1 - F.pow(0.5, matches_per_chain))


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and the distinct digest count. Only candidate duplicates are grouped by text."""
    texts = docs.select(text_or_empty().alias("text"))
    digest_counts = texts.groupBy(F.xxhash64("text").alias("digest")).count()
    duplicate_digests, distinct_count = materialize_and_measure(
        digest_counts, F.count("*"), keep=F.col("count") > 1
    )
    candidate_duplicates, unique_texts = _split_by_digest_bitmap(
        texts, duplicate_digests
    )
    return (
        unique_texts.union(materialize(candidate_duplicates.distinct())),
        distinct_count,
    )


def _split_by_digest_bitmap(
    texts: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those whose ``digest`` may be in ``digests`` and those whose digest definitely is not.

    Joining on digests would shuffle every text, so they are encoded in a bounded-size bitmap, which is broadcast.
    The false positive rate rises as the bitmap fills up.
    """
    word_index = F.pmod(F.shiftright("digest", 6), BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(digest & 63))")
    bitmap = F.broadcast(
        digests.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined = (
        texts.withColumn("digest", F.xxhash64("text"))
        .withColumn("word", word_index)
        .join(bitmap, "word", "left")
    )
    is_bit_set = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_bit_set).select("text"), joined.filter(~is_bit_set).select(
        "text"
    )


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    return texts.select("text", F.explode(F.array(_hash_terms("text"))).alias("terms"))


def _find_cluster_cores(texts: DataFrame, distinct_count: int) -> list[list[int]]:
    """Return the core (terms shared by most members) of each candidate near-duplicate cluster, largest cluster first.

    All texts are grouped by sketch. At most ``SKETCHES_PER_TEXT / SKETCH_SHARE`` groups are large enough, regardless
    of corpus size, and a core is collected to the driver only if its group's average text is similar to it.
    """
    sketch = F.explode(_minhash_sketches(F.col("terms"))).alias("sketch")
    members = F.col("members")
    count = F.col("count")
    sketches = materialize(
        _tokenize_texts(texts)
        .select(F.xxhash64("text").alias("digest"), "terms")
        .select("digest", sketch)
    )
    sketch_counts = sketches.groupBy("sketch").agg(F.count("*").alias("members"))
    frequent_sketches, num_frequent = materialize_and_measure(
        sketch_counts.filter(members >= max(2, SKETCH_SHARE * distinct_count)),
        F.count("*"),
    )
    if not num_frequent:
        return []
    candidates, _ = _split_by_digest_bitmap(
        texts, sketches.join(F.broadcast(frequent_sketches), "sketch")
    )
    member_terms = (
        _tokenize_texts(candidates)
        .select("terms", sketch)
        .join(F.broadcast(frequent_sketches), "sketch")
    )
    term_counts = (
        member_terms.withColumn("term", F.explode("terms"))
        .groupBy("sketch", "members", "term")
        .count()
    )
    in_core = 2 * count > members
    groups = term_counts.groupBy("sketch", "members").agg(
        F.collect_list(F.when(in_core, F.col("term"))).alias("core"),
        _meets_similarity_threshold(
            F.sum(F.when(in_core, count)), F.sum(count), members * F.count_if(in_core)
        ).alias("is_close"),
    )
    cores: list[set[int]] = []
    for group in sorted(
        groups.filter("is_close").collect(),
        key=lambda group: (-group.members, group.sketch),
    ):
        core = set(group.core)
        if not any(
            _meets_similarity_threshold(len(core & other), len(core), len(other))
            for other in cores
        ):
            cores.append(core)
    return [sorted(core) for core in cores]


def _minhash_sketches(terms: Column) -> Column:
    """Compute MinHash keys by bucketing the term hashes and hashing the smallest few in each non-empty bucket."""

    def bottom_k(bucket_id: Column) -> Column:
        bucket_terms = F.filter(
            terms, lambda term: F.pmod(term, SKETCHES_PER_TEXT) == bucket_id
        )
        return F.slice(F.sort_array(bucket_terms), 1, TERMS_PER_SKETCH)

    buckets = F.transform(
        F.lit(list(range(SKETCHES_PER_TEXT))).cast("array<bigint>"), bottom_k
    )
    return F.transform(
        F.filter(buckets, lambda bucket: F.size(bucket) > 0),
        lambda bucket: F.xxhash64(bucket),
    )


def _find_matching_core(terms: Column, cores: list[list[int]]) -> Column:
    """Return the index of the first core similar to ``terms``, or null if there is none."""

    def is_similar(core: Column) -> Column:
        return _meets_similarity_threshold(
            F.size(F.array_intersect(terms, core)), F.size(terms), F.size(core)
        )

    table = F.from_json(F.lit(json.dumps(cores)), "array<array<bigint>>")
    return F.array_min(
        F.transform(table, lambda core, index: F.when(is_similar(core), index))
    )


def _meets_similarity_threshold(
    overlap: int | Column, left_size: int | Column, right_size: int | Column
) -> bool | Column:
    """Check whether two sets with these sizes and overlap reach a Jaccard similarity of ``CLUSTER_MIN_SIMILARITY``."""
    return (
        overlap * (1 + CLUSTER_MIN_SIMILARITY)
        >= (left_size + right_size) * CLUSTER_MIN_SIMILARITY
    )


def _hash_terms(text: str) -> Column:
    """Return the 64-bit hashes of a text's distinct terms."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _in_hash_table(term: Column, values: tuple[int, ...]) -> Column:
    """Test membership in a literal hash table. This uses one query plan node, whereas ``isin`` uses one per value."""
    buckets = [[] for _ in range(len(values) // TERMS_PER_BUCKET + 1)]
    for value in values:
        buckets[value % len(buckets)].append(value)
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<bigint>>")
    return F.array_contains(table[F.pmod(term, F.lit(len(buckets))).cast("int")], term)


def _compute_fingerprint(
    lexicon_terms: Column, all_terms: Column, settings: IMatchSettings
) -> Column:
    def halve_subset(acc: Column, bit_mask: Column) -> Column:
        subset = F.filter(acc.terms, lambda term: term.bitwiseAND(bit_mask) == 0)
        return bind_once(
            subset,
            lambda terms: _state(
                terms, F.concat(acc.hashes, F.lit(":"), _subset_hash(terms))
            ),
        )

    def hash_chains(terms: Column) -> Column:
        def hash_chain(chain_id: Column) -> Column:
            rehashed = F.transform(
                terms, lambda term: F.xxhash64(term.bitwiseXOR(chain_id))
            )
            bit_masks = F.lit([1 << bit for bit in range(settings.halvings)]).cast(
                "array<bigint>"
            )
            return F.aggregate(
                bit_masks, _state(rehashed, F.lit("")), halve_subset
            ).hashes

        chains = F.transform(
            F.lit(list(range(settings.chains))).cast("array<bigint>"), hash_chain
        )
        return F.array_join(chains, "")

    def build_fingerprint(matched_terms: Column) -> Column:
        has_min_terms = F.size(matched_terms) >= settings.min_terms
        all_terms_sorted = F.sort_array(all_terms)
        has_coverage = has_min_terms & (
            F.size(matched_terms) >= F.size(all_terms) * settings.min_coverage
        )
        term_sets = F.when(has_coverage, F.array(matched_terms)).otherwise(
            F.array(matched_terms, all_terms_sorted)
        )
        primary_hash = F.hex(
            F.xxhash64(F.when(has_min_terms, matched_terms).otherwise(all_terms_sorted))
        )
        return F.lower(
            F.concat(
                primary_hash, F.array_join(F.transform(term_sets, hash_chains), "")
            )
        )

    return bind_once(F.sort_array(lexicon_terms), build_fingerprint)


def _state(terms: Column, hashes: Column) -> Column:
    return F.struct(terms.alias("terms"), hashes.alias("hashes"))


def _subset_hash(terms: Column) -> Column:
    return F.when(
        F.size(terms) > 0, F.hex(F.shiftrightunsigned(F.xxhash64(terms), 40))
    ).otherwise("")


def _fingerprint_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    settings: IMatchSettings,
    text: str,
    output: str,
) -> DataFrame:
    """Compute the same fingerprints using joins. Supports any lexicon size, but shuffles the terms and documents."""
    digest_col = unique_column_name(docs, "digest")
    matched_terms_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(digest_col, F.md5(text_or_empty(text)))
    occurrences = skew_aware_join(
        keyed_docs.select(digest_col, F.explode(_hash_terms(text)).alias("term")),
        lexicon,
        ["term"],
        "left_semi",
    )
    joined = skew_aware_join(
        keyed_docs,
        occurrences.groupBy(digest_col).agg(
            F.collect_set("term").alias(matched_terms_col)
        ),
        [digest_col],
    )
    fingerprint = _compute_fingerprint(
        F.coalesce(matched_terms_col, F.array().cast("array<bigint>")),
        _hash_terms(text),
        settings,
    )
    return joined.select(*columns_except(docs, [output]), fingerprint.alias(output))
