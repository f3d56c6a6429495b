"""Jobs that run each operator on a stored corpus: a directory with ``documents.parquet`` and ``labels.parquet``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    text_or_empty,
    word_count,
)
from reelmart.llm.imatch import build_lexicon, fingerprint_documents
from reelmart.llm.license_scan import scan_licenses
from reelmart.llm.mixing import allocate_copies, assign_cyclic_weights
from reelmart.llm.packing import PackingSettings, pack_documents
from reelmart.llm.quality_classifier import fit_quality, score_quality
from reelmart.llm.repetition import apply_quality_rules
from reelmart.llm.simhash import find_near_duplicate_groups
from reelmart.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from reelmart.llm.token_ledger import TokenLedger
from reelmart.llm.tokenizing import Vocabulary
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize

__all__ = [
    "document_fingerprints",
    "license_report",
    "near_duplicates",
    "packed_pieces",
    "quality_rule_report",
    "quality_scores",
    "repeated_passages",
    "source_mix",
    "token_totals",
    "toxicity_scores",
]

# (holdout fold, number of folds) for each classifier. The holdout fold is excluded from training.
QUALITY_HOLDOUT = 1, 3
TOXICITY_HOLDOUT = 2, 4
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

MIX_WEIGHTS = 5, 2, 1
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def packed_pieces(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_file: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Pack the corpus into sequences and return the position and token id checksum of each document piece."""
    docs = read_documents(spark, corpus_dir)
    pieces = pack_documents(
        docs, Vocabulary.load(tokenizer_file), PackingSettings(sequence_length)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(
    spark: SparkSession, corpus_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, corpus_dir).select("doc_id", "text"), window
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, corpus_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_totals(
    spark: SparkSession,
    corpus_dir: str,
    ledger_dir: str | None = None,
    tokenizer_file: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Sync the token ledger with the corpus and return its totals by source, language and tokenizer.

    All inserts, updates and deletes since the last run are committed as one batch.
    """
    ledger = TokenLedger(Source(spark, corpus_dir).open_target(ledger_dir))
    changes = ledger.changes_to(
        read_documents(spark, corpus_dir), Vocabulary.load(tokenizer_file)
    )
    ledger.commit(batch_id or uuid4().hex, changes)
    return ledger.totals()


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licences and rights reservations detected in each document."""
    scanned = scan_licenses(read_documents(spark, corpus_dir))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the holdout fold and score every document."""
    docs = read_documents(spark, corpus_dir)
    is_holdout = in_fold(*TOXICITY_HOLDOUT)
    model = fit_toxicity(
        docs, read_labels(spark, corpus_dir, "toxic").filter(~is_holdout)
    )
    return _to_predictions(
        score_toxicity(docs, model).withColumn("held_out", is_holdout),
        TOXICITY_THRESHOLD,
    )


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_documents(spark, corpus_dir)
    return fingerprint_documents(docs, build_lexicon(docs)).select(
        "doc_id", "fingerprint"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, given the target source weights."""
    doc_sizes = materialize(
        read_documents(spark, corpus_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix = allocate_copies(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
        size=F.col("size"),
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    results = apply_quality_rules(read_documents(spark, corpus_dir))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
        "failed_rule"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality classifier on the labels outside the holdout fold and score every document."""
    docs = read_documents(spark, corpus_dir)
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality(
        docs, read_labels(spark, corpus_dir, "quality").filter(~is_holdout)
    )
    return _to_predictions(
        score_quality(docs, model).withColumn("held_out", is_holdout), QUALITY_THRESHOLD
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
