"""Sum one fixed-length vector per partition, using blockwise tree reduction with bounded fan-in."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from threadlens.llm.tasks import Columns, map_groups, map_partitions

FAN_IN = 512
_BLOCK_SIZE = 1 << 15
_SCHEMA = "block int, source int, values binary"


def _compress_block(values: np.ndarray) -> bytes:
    block = np.zeros(_BLOCK_SIZE)
    block[: len(values)] = values
    return pa.compress(block, "zstd", asbytes=True)


def _decompress_block(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), 8 * _BLOCK_SIZE, "zstd"))


def _sum_blocks(group: pa.Table) -> Columns:
    total = _compress_block(sum(map(_decompress_block, group["values"])))
    return {
        "block": group["block"][:1],
        "source": group["source"][:1],
        "values": [total],
    }


def sum_over_partitions(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Apply ``vector_fn`` to each partition's chunks and sum the resulting vectors."""

    def compute_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = np.split(vector_fn(chunks), range(_BLOCK_SIZE, length, _BLOCK_SIZE))
        nonzero_ids = [block_id for block_id, block in enumerate(blocks) if block.any()]
        packed = [_compress_block(blocks[block_id]) for block_id in nonzero_ids]
        yield {"block": nonzero_ids, "values": packed}

    blocks = map_partitions(df, compute_blocks, "block int, values binary")
    blocks = blocks.withColumn("source", spark_partition_id())
    n_sources = df.rdd.getNumPartitions()
    while n_sources > 1:
        n_sources = -(-n_sources // fan_in)
        rekeyed = blocks.withColumn("source", col("source") % n_sources)
        blocks = map_groups(rekeyed, ["block", "source"], _sum_blocks, _SCHEMA)
    block_sums = blocks.toArrow()
    total = np.zeros((-(-length // _BLOCK_SIZE), _BLOCK_SIZE))
    for block_id, packed in zip(block_sums["block"].to_pylist(), block_sums["values"]):
        total[block_id] += _decompress_block(packed)
    return total.ravel()[:length]
