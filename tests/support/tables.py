"""Helpers for writing source tables from Python rows and collecting results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.schemas import SOURCE_SCHEMAS

# Defaults for columns that are never null in the source. Tests can override them.
_DEFAULT_TIMESTAMPS = dict.fromkeys(
    ("last_update", "payment_date", "called_at"), "2022-01-01"
)


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, and omitted columns without a default are null."""
    for name in SOURCE_SCHEMAS:
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def add_file(source_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Timestamps and decimals may be passed as strings."""
    schema = _arrow_schema(name)
    with_defaults = ({**_DEFAULT_TIMESTAMPS, **row} for row in rows)
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in with_defaults
    ]
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark skips hidden files, so a running stream never reads a partially written file.
    temp_path = table_dir / f".{uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), temp_path)
    temp_path.rename(table_dir / f"{uuid4().hex}.parquet")


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    typed_rows = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(typed_rows, schema), schema_ddl)


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run SQL in DuckDB over the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts via Arrow, which preserves timezone-naive timestamps."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_records(result)]


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row, ignoring order. Floats are rounded to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_tuples(result)
    )


def assert_matches_sql(result: DataFrame, source_dir: str, query: str) -> None:
    actual = result.toArrow()
    expected = run_sql(source_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


def list_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_decimal(data_type):
        return Decimal(value)
    return value
