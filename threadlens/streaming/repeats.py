"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, dropping duplicates however late they arrive.

    On a stream, Spark shuffles every duplicate to the task that holds the key's state. Each Arrow
    batch is therefore deduplicated locally first, so that a hot key can't overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_at", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
