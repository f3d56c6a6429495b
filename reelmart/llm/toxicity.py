"""Score toxicity by fuzzy matching against a lexicon, weighting each hit by its context.

The lexicon is learned from labelled documents, along with an allowlist of benign words that resemble its
terms. Counts are pooled by stem, so a term with many inflections is detected even if each one is rare.
A hit is upweighted when the surrounding words address someone, and downweighted when they quote or discuss
the term. Logistic regression converts the summed hit weights to a probability. Scoring needs no shuffle.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, annotate, as_strings
from reelmart.llm.corpus import sample_labelled_documents
from reelmart.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon, Match
from reelmart.llm.words import Words
from reelmart.operators.lookups import skew_aware_join
from reelmart.sources.scratch import materialize

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 5_000
MAX_LOOKALIKES = 100_000
MAX_CACHED_TOKENS = 300_000
MAX_CACHED_TOKEN_LETTERS = 32
MIN_TERM_PRECISION = 0.7
MIN_TERM_WEIGHT = 0.05
# Prior estimate of the number of abusive words in a vocabulary.
EXPECTED_TERMS = 200
TERMS_PER_DOCUMENT = 4
# Terms that are at least 95% likely to be abusive bypass the per-document top-k filter.
CONFIDENT_LOG_ODDS = math.log(19)
# Bottom-k MinHash size: documents are near-duplicates if this many of their lowest word hashes match.
FAMILY_HASHES = 4
STEM_LENGTHS = range(3, 11)
CONTEXT_WORDS = 6

# Words that address the reader, and words that report or discuss speech: English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself du dich dir dein deine euch tu toi vous tú usted eres".split()
)
REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term phrase slur insult means reported "
    "sagte schrieb nannte wort begriff zitat dit écrit traité mot terme citation "
    "dijo escribió llamó palabra término insulto".split()
)
ADDRESSED, QUOTED, REPORTED = 2.0, 0.15, 0.3

# Prior means for the intercept, the exact-match weight and the fuzzy-match weight.
PRIOR_COEFFICIENTS = (-3.0, 4.0, 2.5)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:[@$!*]+[^\W_]+)*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{3,}")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OPENING_QUOTE_PATTERN = re.compile(r"""[(\[]*["'“„‘«‹]""")
_CLOSING_QUOTE_PATTERN = re.compile(r"""["'”“’»›][.,;:!?)\]]*$""")
_HITS_SCHEMA = (
    "array<struct<position: long, term: string, edits: int, context: double>>"
)

Count = TypeVar("Count", float, Column)


class Hit(NamedTuple):
    position: int
    term: str
    edits: int
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase ``terms`` weighted from 0 to 1, with benign ``lookalikes`` excluded from matching.

    A term that ends in ``*`` is a stem and matches any suffix. Scoring only requires the terms; fitting
    is optional.
    """

    terms: Mapping[str, float]
    max_edits: int = 1
    lookalikes: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the lexicon ``hits`` (word ``position``, ``term``, ``edits``, ``context``).

    The score depends only on the text. All texts with no hits, including null and empty ones, score the same.
    """

    def score_batch(texts: pa.Array) -> Columns:
        hits = _find_hits(texts, model)
        return {
            "score": _logistic(_build_features(hits, model) @ model.coefficients),
            "hits": hits,
        }

    return annotate(docs, score_batch, f"score double, hits {_HITS_SCHEMA}")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_edits: int = 1,
    max_training_rows: int = MAX_TRAINING_ROWS,
    clear_log_odds: float = CONFIDENT_LOG_ODDS,
    terms_per_document: int = TERMS_PER_DOCUMENT,
    max_weak_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on a deduplicated sample of at most ``max_training_rows`` of ``labels`` (``doc_id``, ``label``).

    Every term whose own log odds reach ``clear_log_odds`` is learned, with no cap. A weaker term must rank in
    the top ``max_weak_terms`` weak candidates and in the top ``terms_per_document`` terms of a toxic document.

    If either class has no examples, the model contains only ``known_terms`` and the prior coefficients.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, max_training_rows).distinct()
    )
    known_weights = dict.fromkeys(map(str.lower, known_terms), 1.0)
    tokenized = annotate(sample, _distinct_words, "words array<string>")
    # Materialize the keys, or Spark would rehash the document's whole word array for every exploded row.
    minhash = F.xxhash64(
        F.slice(
            F.sort_array(F.transform("words", lambda word: F.xxhash64(word))),
            1,
            FAMILY_HASHES,
        )
    )
    keyed = materialize(
        tokenized.select(
            F.xxhash64("words").alias("document"),
            minhash.alias("family"),
            "label",
            "words",
        )
    )
    occurrences = keyed.select(
        "document", "family", "label", F.explode("words").alias("word")
    )
    count_exprs = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(
        F.col("label") != 1
    ).alias("clean")
    counts = materialize(occurrences.groupBy("word").agg(*count_exprs))
    vocab_size, toxic_total, clean_total = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total:
        return ToxicityModel(known_weights, max_edits)
    log_odds = partial(
        _log_odds,
        usual=toxic_total / (toxic_total + clean_total),
        vocabulary=vocab_size,
    )
    selected_terms = _select_predictive_terms(
        occurrences,
        counts,
        log_odds,
        clear_log_odds,
        terms_per_document,
        max_weak_terms,
    )

    def compute_term_weights(
        toxic_left_out: int = 0, clean_left_out: int = 0
    ) -> dict[str, float]:
        return {
            term: float(
                _logistic(
                    log_odds(toxic - toxic_left_out, max(clean - clean_left_out, 0))
                )
            )
            for term, toxic, clean in selected_terms
        } | known_weights

    lookalikes = _lookalikes(counts, ToxicityModel(compute_term_weights(), max_edits))
    model = ToxicityModel(compute_term_weights(), max_edits, frozenset(lookalikes))
    # Score each example with leave-one-out (LOO) counts, or label leakage would make the model overconfident.
    loo_lookalikes = frozenset(word for word, clean in lookalikes.items() if clean > 1)
    clean_loo_model = replace(
        model, terms=compute_term_weights(clean_left_out=1), lookalikes=loo_lookalikes
    )
    toxic_loo_model = replace(model, terms=compute_term_weights(toxic_left_out=1))
    examples = _with_features(sample.filter("label = 1"), toxic_loo_model).union(
        _with_features(sample.filter("label <> 1"), clean_loo_model)
    )
    return replace(model, coefficients=_fit_coefficients(examples))


def context_score(before: Sequence[str], token: str, after: Sequence[str]) -> float:
    """Return a hit's context weight: 1 if neutral, higher if aimed at the reader, lower if quoted or reported."""
    context_words = {word for tok in (*before, *after) for word in normalise_token(tok)}
    in_quote = False
    for tok in before:
        in_quote = (
            in_quote or bool(_OPENING_QUOTE_PATTERN.match(tok))
        ) and not _CLOSING_QUOTE_PATTERN.search(tok)
    quote_tokens = (
        tok
        for tok in (token, *after)
        if _OPENING_QUOTE_PATTERN.match(tok) or _CLOSING_QUOTE_PATTERN.search(tok)
    )
    has_closing_quote = not _OPENING_QUOTE_PATTERN.match(next(quote_tokens, '"'))
    if in_quote or has_closing_quote or _OPENING_QUOTE_PATTERN.match(token):
        return QUOTED * (REPORTED if context_words & REPORTING_WORDS else 1.0)
    if context_words & SECOND_PERSON_WORDS:
        return ADDRESSED
    return REPORTED if context_words & REPORTING_WORDS else 1.0


def normalise_token(token: str) -> list[str]:
    """Split a token into lowercase words, decoding leetspeak and collapsing long runs of a repeated character."""
    normalised = _REPEATED_CHAR_PATTERN.sub(r"\1", token.lower())
    if normalised.isalpha():
        return [normalised]
    return [
        word.translate(_LEETSPEAK_TABLE)
        for word in _WORD_PATTERN.findall(normalised)
        if not word.isdigit()
    ]


class _TokenMatchCache(dict):
    """A bounded cache of each token's first match, or None. Nothing is evicted, since frequent tokens arrive early."""

    def __init__(
        self, terms: frozenset[str], max_edits: int, lookalikes: frozenset[str]
    ):
        self.lexicon = FuzzyLexicon(terms, max_edits)
        self._lookalikes = lookalikes

    def __missing__(self, token: str) -> Match | None:
        match = None
        for word in normalise_token(token):
            if word not in self._lookalikes and (match := self.lexicon.nearest(word)):
                break
        if len(self) < MAX_CACHED_TOKENS and len(token) <= MAX_CACHED_TOKEN_LETTERS:
            self[token] = match
        return match


# Keep one cache per worker process so that its matches and automaton states are reused across tasks.
_get_worker_cache = lru_cache(maxsize=1)(_TokenMatchCache)


def _get_match_cache(model: ToxicityModel) -> _TokenMatchCache:
    return _get_worker_cache(
        frozenset(model.terms), model.max_edits, frozenset(model.lookalikes)
    )


def _find_hits(texts: pa.Array, model: ToxicityModel) -> list[list[Hit]]:
    words = Words(texts)
    tokens = as_strings(words.vocabulary)
    matches = list(map(_get_match_cache(model).__getitem__, tokens))
    hits = [[] for _ in range(len(texts))]
    for word_index in np.flatnonzero(
        np.fromiter(map(bool, matches), bool)[words.codes]
    ).tolist():
        text_index = words.text_of[word_index]
        code = words.codes[word_index]
        start, end = words.offsets[text_index : text_index + 2].tolist()
        before = [
            tokens[i]
            for i in words.codes[max(start, word_index - CONTEXT_WORDS) : word_index]
        ]
        after = [
            tokens[i]
            for i in words.codes[
                word_index + 1 : min(end, word_index + 1 + CONTEXT_WORDS)
            ]
        ]
        context = context_score(before, tokens[code], after)
        hits[text_index].append(
            Hit(word_index - start, matches[code].term, matches[code].edits, context)
        )
    return hits


def _build_features(hits_per_text: list[list[Hit]], model: ToxicityModel) -> np.ndarray:
    """Build one feature row per text: an intercept, and log1p of the summed exact and fuzzy hit weights."""
    weight_sums = np.zeros((len(hits_per_text), 2))
    for text_index, hits in enumerate(hits_per_text):
        for hit in hits:
            weight_sums[text_index, min(hit.edits, 1)] += (
                model.terms[hit.term] * hit.context
            )
    return np.column_stack([np.ones(len(weight_sums)), np.log1p(weight_sums)])


def _distinct_words(texts: pa.Array) -> Columns:
    words = Words(texts)
    per_token = pa.array(
        [normalise_token(token) for token in as_strings(words.vocabulary)],
        pa.list_(pa.string()),
    )
    normalised = per_token.take(words.codes)
    pairs = pa.table(
        {
            "text": words.text_of[pc.list_parent_indices(normalised).to_numpy()],
            "word": normalised.flatten(),
        }
    )
    distinct = (
        pairs.group_by(["text", "word"], use_threads=False)
        .aggregate([])
        .sort_by("text")
    )
    offsets = np.searchsorted(distinct["text"].to_numpy(), range(len(texts) + 1))
    return {
        "words": pa.ListArray.from_arrays(offsets, distinct["word"].combine_chunks())
    }


def _log_odds(toxic: Count, clean: Count, usual: float, vocabulary: int) -> Count:
    """Return the posterior log odds that a word is abusive, given its toxic and clean document counts.

    ``usual`` is the base rate of toxic documents for a neutral word. An abusive word is assumed to appear in clean
    documents 1/20 as often. The prior shrinks with ``vocabulary`` size, since more words look abusive by chance.
    """
    abusive_rate = 1 - (1 - usual) / 20
    prior = min(EXPECTED_TERMS / vocabulary, 0.01)
    return (
        toxic * math.log(abusive_rate / usual) - clean * math.log(20) + math.log(prior)
    )


def _select_predictive_terms(
    occurrences: DataFrame,
    counts: DataFrame,
    log_odds: Callable[..., Column],
    clear_log_odds: float,
    terms_per_document: int,
    max_weak_terms: int,
) -> list[Row]:
    """Return counts for high-confidence abusive words and stems, plus weaker ones in a toxic document's top k.

    The top-k filter drops rare words that merely co-occur with real terms, as in a text with many near-duplicates.
    Each word in a document maps to its highest-scoring term (itself or a stem), with ties going to the longest.
    """
    toxic = F.col("toxic")
    loo_clean = F.greatest(F.col("clean") - 1, F.lit(0))
    is_plausible = (toxic > 1) & (
        log_odds(toxic, loo_clean) >= math.log(MIN_TERM_WEIGHT)
    )
    candidates = counts.withColumnRenamed("word", "term").unionByName(
        _aggregate_stem_counts(counts)
    )
    eligible = candidates.filter(
        is_plausible & (toxic >= MIN_TERM_PRECISION * (toxic + loo_clean))
    )
    scored = materialize(eligible.withColumn("doubt", -log_odds(toxic, F.col("clean"))))
    word_terms = occurrences.filter("label = 1").withColumn(
        "term", F.explode(F.array_append(_stems(), F.col("word")))
    )
    matches = materialize(skew_aware_join(word_terms, scored, ["term"], "left_semi"))
    is_confident = (
        log_odds(F.least(toxic, F.col("witnesses")), F.col("clean")) >= clear_log_odds
    )
    flagged = materialize(
        scored.join(_estimate_effective_counts(matches), "term").withColumn(
            "clear", is_confident
        )
    )
    weak_terms = (
        flagged.filter("NOT clear").orderBy("doubt", "term").limit(max_weak_terms)
    )
    retained_matches = skew_aware_join(
        matches, flagged.filter("clear").union(weak_terms), ["term"], "inner"
    )
    best = F.min_by(
        F.struct("doubt", *candidates.columns, "clear"),
        F.struct("doubt", -F.length("term"), "term"),
    )
    per_word = retained_matches.groupBy("document", "word").agg(
        best.alias("best"), F.max("clear").alias("has_clear_reading")
    )
    ranked = F.sort_array(
        F.collect_list(F.col("best").withField("clear", F.col("has_clear_reading")))
    )
    selected_terms = F.filter(
        ranked, lambda term, rank: term["clear"] | (rank < terms_per_document)
    )
    per_document = per_word.groupBy("document").agg(selected_terms.alias("kept"))
    return (
        per_document.select(F.inline("kept"))
        .drop("doubt", "clear")
        .distinct()
        .collect()
    )


def _estimate_effective_counts(matches: DataFrame) -> DataFrame:
    """Estimate each term's effective sample size: unrelated documents count fully, near-duplicates about once."""
    cluster_counts = matches.groupBy("term", "family", "word").count()
    count = F.col("count")
    return cluster_counts.groupBy("term").agg(
        (F.sum(count) ** 2 / F.sum(count**2)).alias("witnesses")
    )


def _stems() -> Column:
    """Return the prefixes of the ``word`` column, each with the stem wildcard appended."""
    word = F.col("word")
    prefixes = (
        F.when(F.length(word) >= length, word.substr(1, length))
        for length in STEM_LENGTHS
    )
    return F.array_compact(
        F.array(*(F.concat(prefix, F.lit(STEM_WILDCARD)) for prefix in prefixes))
    )


def _aggregate_stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, excluding the highest toxic count so that one word alone cannot make a stem toxic."""
    word_stems = counts.withColumn("term", F.explode(_stems()))
    return word_stems.groupBy("term").agg(
        (F.sum("toxic") - F.max("toxic")).alias("toxic"), F.sum("clean").alias("clean")
    )


def _lookalikes(counts: DataFrame, model: ToxicityModel) -> dict[str, int]:
    """Return words from mostly clean documents that would falsely match a term, with their clean document counts."""

    def match_batch(words: pa.Array) -> Columns:
        matches = map(_get_match_cache(model).lexicon.nearest, as_strings(words))
        return {"term": [match.term if match else None for match in matches]}

    benign_words = counts.filter("clean >= toxic").select(
        F.col("word").alias("text"), "clean"
    )
    false_positives = (
        annotate(benign_words, match_batch, "term string")
        .filter("term <> text")
        .select("text", "clean")
    )
    return dict(
        false_positives.orderBy(F.desc("clean"), "text").limit(MAX_LOOKALIKES).collect()
    )


def _fit_coefficients(examples: DataFrame) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior on the distinct feature rows of the bounded sample."""
    features, labels, counts = map(
        np.array, zip(*sorted(examples.groupBy("features", "label").count().collect()))
    )
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    # Updates on the Jaakkola-Jordan quadratic bound cannot overshoot, even if the classes are separable.
    for _ in range(2000):
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        curvature = features.T * (
            counts * np.tanh(margins / 2) / (2 * margins)
        ) @ features + np.eye(len(prior))
        coefficients = np.linalg.solve(
            curvature, features.T @ (counts * (labels - 0.5)) + prior
        )
    return tuple(coefficients.round(6).tolist())


def _with_features(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> Columns:
        return {
            "features": _build_features(_find_hits(texts, model), model)
            .round(2)
            .tolist()
        }

    return annotate(sample, featurize_batch, "features array<double>")


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
