"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 * SLICE_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `BATCH_BYTES` unless a limit is already set. Does not affect results.

    By default a batch of documents reaches 64 MB, and a task holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `column` holds at most `SLICE_BYTES` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[dict]:
    """Yield rows as dicts, converting only one slice to Python objects at a time."""
    for batch in slice_batches(batches, column):
        yield from batch.to_pylist()


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema_ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in `schema_ddl` to `df` using an Arrow UDF, replacing any columns with the same names.

    `batch_fn` runs once per task. It receives `inputs` in slices, sized by the first input, and for each slice
    yields one tuple per row. Other columns never leave the JVM, and Spark still prunes unused ones.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    result_type = pa.struct(to_arrow_schema(schema))
    sizing_col = next(iter(inputs))

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in batch_fn(
            slice_batches(map(pa.RecordBatch.from_struct_array, arrays), sizing_col)
        ):
            yield pa.array(list(results), result_type)

    # Marked non-deterministic only so that Spark never inlines the UDF into a filter and evaluates it twice.
    batch_udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = "_" * max(map(len, [*df.columns, *schema.names])) + "computed"
    computed = df.withColumn(
        temp_col,
        batch_udf(struct(*[value.alias(name) for name, value in inputs.items()])),
    )
    return computed.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, splitting on ASCII whitespace."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def position_weights(ngram_size: int) -> np.ndarray:
    """Return a deterministic, pseudo-random odd multiplier for each position in an n-gram."""
    return np.array(
        [xxh3_64_intdigest(b"", seed=position) | 1 for position in range(ngram_size)],
        np.uint64,
    )


def ngram_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, where n is `len(weights)`."""
    if not 0 < len(weights) <= len(hashes):
        return np.empty(0, np.int64)
    return np.correlate(hashes, weights, "valid").view(np.int64)
