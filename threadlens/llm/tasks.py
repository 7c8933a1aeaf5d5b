"""Run vectorized code inside Spark tasks, on chunks small enough to bound worker memory."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.llm.arrays import batch_slices
from threadlens.sources.shipping import ship_library

CHUNK_BYTES = 2 << 20
# A row's index within its chunk fits in this many bits.
ROW_BITS = 14

Columns = Mapping[str, Any]


def text_or_empty(text_col: str) -> Column:
    """Return ``text_col`` aliased to ``text``, with nulls as empty and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(text_col), lit(""))).alias("text")


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    if "text" not in batch.schema.names:
        yield batch
        return
    row_sizes = np.maximum(
        np.asarray(pc.binary_length(batch["text"])), chunk_bytes >> ROW_BITS
    )
    for span in batch_slices(row_sizes, chunk_bytes):
        yield batch[span]


@contextmanager
def _worker_memory_scope() -> Iterator[None]:
    """Make Arrow share NumPy's system allocator, and release unused memory when the task ends.

    Workers are reused across tasks. Separate allocators would each retain their peak memory from
    earlier jobs.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()


def _ddl_to_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks to produce new rows.

    If there is a ``text`` column, a chunk holds about ``chunk_bytes`` of text or one longer text.
    """
    arrow_schema = _ddl_to_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
        )
        with _worker_memory_scope():
            for columns in func(chunks):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless ``func`` to each chunk using ``map_partitions``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group to produce new rows. The caller must bound the group size."""
    arrow_schema = _ddl_to_arrow_schema(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_col``, replacing any with the same name.

    Only the input column is serialized to Python; the other columns stay in the JVM.
    """
    arrow_schema = _ddl_to_arrow_schema(df, schema)
    name = df.select(input_col).columns[0]

    @arrow_udf(schema)
    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({name: values}) for values in arrays)
        with _worker_memory_scope():
            for chunk in (
                chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
            ):
                yield pa.RecordBatch.from_pydict(
                    func(chunk[name]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in filters on its result.
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed = df.withColumn(temp_col, compute.asNondeterministic()(input_col))
    fields = {field: col(temp_col)[field] for field in arrow_schema.names}
    return computed.withColumns(fields).drop(temp_col)
