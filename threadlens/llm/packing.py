"""Pack tokenized documents into training sequences using cutting-stock column generation.

``tokenize_and_split`` produces pieces that fit in a sequence, ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` builds the padded sequences. The linear program only
receives the length histogram; ranking and assigning the pieces runs in Spark.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.llm.arrays import parent_indices, concat_ranges, to_binaries
from threadlens.llm.cutting_stock import plan_bins
from threadlens.llm.tables import deduplicate_by_id
from threadlens.llm.tasks import Columns, map_chunks, text_or_empty
from threadlens.llm.token_ids import encoder_of
from threadlens.operators.skew import get_shuffle_partitions
from threadlens.sources.filesystem import Location
from threadlens.sources.workspace import materialize

CAPACITY = 4_096
LENGTH_CLASSES = 512


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    by_word: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, encoded as little-endian uint32. Set ``by_word`` if the tokenizer
    drops whitespace and never merges across it; each worker then caches token ids per word.

    A null or empty text yields only the end id, and a long text yields as many pieces as needed.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    Other columns are ignored, and empty input produces no pieces.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        encoder = encoder_of(tokenizer_json.value)
        ids, sizes = (encoder.encode_by_word if by_word else encoder.encode)(
            chunk["text"]
        )
        ids = np.insert(ids, np.cumsum(sizes), end_id)
        sizes = sizes + 1
        piece_counts = -(-sizes // capacity)
        row = parent_indices(piece_counts)
        start = capacity * concat_ranges(0, piece_counts)
        length = np.minimum(sizes[row] - start, capacity)
        return {
            "doc_id": chunk["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": sizes[row],
            "ids": to_binaries(ids.astype("<u4", copy=False), 4 * length),
        }

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(text_col))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(
        deduplicate_by_id(texts, "doc_id", "text"), tokenize_chunk, schema
    )


def _slots(spark: SparkSession, plan: list[tuple[dict[int, int], int]]) -> DataFrame:
    """Build a lookup table of the rank range and target sequences for each size in each pattern."""
    slots, next_rank, first_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for size, per_sequence in pattern.items():
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + per_sequence * n_sequences
            slots.append(
                (size, first_rank, next_rank[size], per_sequence, first_sequence)
            )
        first_sequence += n_sequences
    names = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]
    columns = np.array(slots, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))


def _rank_within_size(sized: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each size, sharding to avoid sending a size to one task."""
    order_cols = [col("piece.doc_id"), col("piece.start")]
    shard = pmod(xxhash64(*order_cols), get_shuffle_partitions(sized.sparkSession))
    sharded = sized.withColumn("shard", shard)
    shard_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - col("count")
    shards = sharded.groupBy("size", "shard").count().withColumn("before", shard_offset)
    row_num = row_number().over(
        Window.partitionBy("size", "shard").orderBy(*order_cols)
    )
    return sharded.join(shards, ["size", "shard"]).withColumn(
        "rank", col("before") + row_num - 1
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Requires ``doc_id``, ``start`` and ``length``. Other columns pass through unless an output
    column replaces them. For planning, lengths are rounded up into ``length_classes`` equal-width
    buckets, which costs about half a bucket width of padding per piece.

    Pieces in the same bucket are ranked by a hash of ``doc_id`` and ``start``. Duplicate rows are
    packed separately, and empty input produces an empty result. Raises ValueError if any length is
    null or outside the range 1 to ``capacity``.
    """
    n_buckets = min(length_classes, capacity)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    size = expr(f"(bigint(length) * {n_buckets} + {capacity - 1}) div {capacity}")
    sized = pieces.select(struct("*").alias("piece"), size.alias("size"))
    valid_size = when(col("size").between(1, n_buckets), col("size"))
    histogram = dict(sized.groupBy(valid_size).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    slots = _slots(pieces.sparkSession, plan_bins(histogram, n_buckets))
    length = col("piece.length")
    window = (
        Window.partitionBy("sequence_id")
        .orderBy(length.desc(), "piece.doc_id", "piece.start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _rank_within_size(sized)
        .join(broadcast(slots), "size")
        .filter("first_rank <= rank and rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "piece.*",
            "sequence_id",
            zeroifnull(F.sum(length).over(window)).alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Build each sequence's ``ids``, padded to ``capacity`` unless ``n_tokens`` is a power of two."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )
