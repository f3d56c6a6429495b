"""Helpers for reading a corpus and its labels, and for adding columns without name collisions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (0, 1 or null) for the given label column: ``quality`` or ``toxic``."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").select(
        "doc_id", F.col(label_column).alias("label")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(column), F.lit(r"\S+")).cast("long")


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), expression)[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row belongs to ``fold``, based on the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> list[Column]:
    """Return a composite key of two non-null hashes that distinguishes documents with null or duplicate ids.

    Both hashes cover the id and the text, so all 96 bits guard against collisions when either one differs.
    """
    return [F.xxhash64("doc_id", text_or_empty()), F.hash("doc_id", text_or_empty())]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except ``names``, quoted to handle special characters."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return the ``text`` and ``label`` of their documents.

    The limit allows the labels to be broadcast, so no text is shuffled. Null ids and null labels are
    ignored, and an id with multiple labels gets the maximum.
    """
    valid_labels = labels.filter("label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    max_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    sampled_labels = materialize(
        max_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")
