"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is checkpointed to Parquet and read back by the next, so an executor failure or an interrupted run
recomputes at most one stage. All stages except the last return the document columns and drop any others. They
process each text without truncation, and empty input produces empty output.

    python corpus_pipeline.py run CORPUS_DIR --target-dir TARGET_DIR
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.cli import main
from reelmart.llm.corpus import DOCUMENT_COLUMNS, in_fold, read_documents, read_labels
from reelmart.llm.jobs import (
    MIX_BUDGET,
    MIX_MAX_COPIES,
    MIX_WEIGHTS,
    QUALITY_HOLDOUT,
    QUALITY_THRESHOLD,
)
from reelmart.llm.mixing import allocate_copies, assign_cyclic_weights, explode_copies
from reelmart.llm.packing import pack_documents
from reelmart.llm.quality_classifier import fit_quality, score_quality
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.substring_dedup import remove_repeated_passages
from reelmart.llm.tokenizing import Vocabulary
from reelmart.sources.files import list_file_versions, hash_file_listing
from reelmart.sources.operational import Source
from reelmart.sources.scratch import short_lived_scratch

_OWNER = "the corpus pipeline"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty, and duplicate rows get the same score.

    The classifier is trained on the stored corpus, which the labels refer to. Without labels, all rows are kept.
    """
    labels = read_labels(spark, sf_dir, "quality").filter(~in_fold(*QUALITY_HOLDOUT))
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS),
        fit_quality(read_documents(spark, sf_dir), labels),
    )
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).drop("score")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to one row with the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents whose words were all removed.

    Null and empty texts are kept unchanged. Identical rows count as duplicates of each other.
    """
    cleaned = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(
        F.col("n_chars")
    )
    remaining = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each row zero, one or two times with its original id.

    Null is treated as its own source. A text with no words gets only the integer part of its source's sampling rate.
    """
    allocations = allocate_copies(
        docs.select(*DOCUMENT_COLUMNS),
        assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
    )
    return explode_copies(allocations).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its token ids and their checksum.

    Every copy of a document is packed. A null text produces one token.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents under ``sf_dir`` and return the packed segments.

    ``target_dir`` holds a plain Parquet directory per stage. An interrupted run resumes at the first stage without
    a ``_SUCCESS`` marker, unless the document or label files have changed. Each attempt writes to a new
    directory, so nothing is overwritten.
    """
    store = Source(spark, sf_dir).open_target(target_dir)
    store.check_owner(_OWNER)
    docs = read_documents(spark, sf_dir)
    input_hash = hash_file_listing(
        list_file_versions(docs)
        | list_file_versions(read_labels(spark, sf_dir, "quality"))
    )
    for name, stage in STAGES:
        attempt_prefix = f"corpus-{input_hash[:16]}/{name}/attempt-"
        success_markers = store.folder.find(f"{attempt_prefix}*/_SUCCESS")
        stage_dir = (
            success_markers[0].removesuffix("/_SUCCESS")
            if success_markers
            else store.folder.new_name(attempt_prefix)
        )
        if not success_markers:
            with short_lived_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{store.location}/{stage_dir}"
                )
        docs = spark.read.parquet(f"{store.location}/{stage_dir}")
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
