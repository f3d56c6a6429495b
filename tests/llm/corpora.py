"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école no break\x1fhere \u0085 next",
    "nul\x00inside 😀😀 中文 #*$%&|<> it's <|endoftext|>  <|endoftext|>x",
    "same line\nsame line\n\n\n same line\nsame line\r\n",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)

    def generate_word() -> str:
        digits = str(int(vocabulary ** rng.random()))
        return "".join(
            "ba ke li mo nu pa re si to vu".split()[int(digit)] for digit in digits
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with non-contiguous ids and some null languages and sources."""
    return [
        (
            7 * index,
            text,
            ("en", "de", None)[index % 3],
            ("web", "books", "Web", None)[index % 4],
            len(text or ""),
        )
        for index, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts))


def write_corpus(
    corpus_dir: Path, texts: Iterable[str | None], labels: Iterable[tuple] = ()
) -> str:
    """Write documents and labels as Parquet and return the directory. ``labels`` are ``(doc_id, quality, toxic)``."""
    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    tables = {
        "documents": (
            make_document_rows(texts),
            dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64),
        ),
        "labels": (labels, dict(doc_id=int64, quality=int32, toxic=int32)),
    }
    corpus_dir.mkdir(parents=True, exist_ok=True)
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus two whose names need quoting."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in (*names, "a.b", "back`tick"))
    )


def assert_matches_sql(result: DataFrame, corpus_dir: str, query: str) -> None:
    """Assert that ``result`` matches the DuckDB query's output, comparing only the columns the query selects."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query).to_arrow_table()
    actual = result.select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
