"""Run NumPy and Arrow code inside Spark tasks on size-limited batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.corpus import columns_except, text_or_empty
from reelmart.sources.shipping import ship_library

MAX_SLICE_BYTES = 1 << 20

# Maps column names to lists or arrays of equal length.
Columns = Mapping[str, Any]


def annotate(
    docs: DataFrame, compute_columns: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``compute_columns`` derives from an array of texts. Only the text column leaves the JVM."""
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _to_batch(compute_columns(texts[row_slice]), arrow_schema)
            for row_slice in compute_text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # The generator blocks predicate pushdown, which would duplicate the UDF call in every filter on its result.
    return docs.select(
        *columns_except(docs, spark_schema.names),
        F.inline(F.array(annotate_udf(text_or_empty())))
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of record batches, producing rows with ``schema``."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_batch(columns, arrow_schema) for columns in transform(batches)
        ),
        spark_schema,
    )


def compute_text_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices, each with at most ``MAX_SLICE_BYTES`` of text excluding its first row."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // MAX_SLICE_BYTES
    )
    split_indices = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of ``text`` in each."""
    for batch in batches:
        for row_slice in compute_text_slices(batch["text"]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` so that no key spans two batches. Group sizes must be bounded."""
    buffered = None
    for batch in batches:
        if buffered is not None:
            split_index = int(
                np.searchsorted(
                    batch[key].to_numpy(), buffered[key][-1].as_py(), side="right"
                )
            )
            buffered = pa.concat_batches([buffered, batch[:split_index]])
            batch = batch[split_index:]
        if batch.num_rows:
            if buffered is not None:
                yield buffered
            buffered = batch
    if buffered is not None:
        yield buffered


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to UTF-8 ``bytes``, whose ``split`` and ``lower`` methods are ASCII-only."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to ``str``, replacing invalid UTF-8 bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' contiguous bytes, and the offsets of the text boundaries within it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    )
