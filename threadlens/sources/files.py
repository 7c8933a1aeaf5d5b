"""Read and write Parquet, JSON Lines and the collector's format (one pretty-printed JSON array per file)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from threadlens.errors import MissingInputError, OutputConflictError
from threadlens.sources.filesystem import Location

PARQUET = "parquet"
JSON_LINES = "json"
JSON_ARRAYS = "json-array"
FORMATS = (PARQUET, JSON_LINES, JSON_ARRAYS)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_OWNERSHIP_MARKER_FILE = "_THREADLENS_TABLE"
_OWNERSHIP_MARKER_TEXT = (
    "Everything in this folder is replaced when the table is written again.\n"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"Unknown format {fmt!r}; choose one of {', '.join(FORMATS)}")


def _create_reader(spark: SparkSession, fmt: str) -> DataFrameReader:
    _check_format(fmt)
    if fmt == PARQUET:
        return spark.read.format("parquet")
    return spark.read.format("json").options(
        multiLine=fmt == JSON_ARRAYS, mode="FAILFAST"
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str = PARQUET
) -> DataFrame:
    """Read a file or folder with a declared schema.

    Missing fields are null. Malformed JSON fails the job, since it would otherwise turn a whole
    array file into one row of nulls.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"Input is missing: nothing at {path}")
    return _create_reader(spark, fmt).schema(schema).load(path).select(*schema.names)


def read_spread(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with enough parallelism for expensive per-row work, such as text cleaning.

    Each row group is read by a single task, so a table with too few row groups to occupy half the
    cores is repartitioned across all cores. Larger tables are never shuffled.
    """
    num_cores = spark.sparkContext.defaultParallelism
    rows = read_table(spark, path, schema)
    location = Location(spark, path)
    if (
        2 * location.count_files(enough=num_cores) * location.row_groups_per_file()
        >= num_cores
    ):
        return rows
    # Hash-partition on the row index to avoid the sort that precedes a round-robin repartition.
    return rows.repartition(num_cores, rows.metadataColumn("_metadata")["row_index"])


def drop_column_if_absent(
    rows: DataFrame, column: str, path: str, fmt: str
) -> DataFrame:
    """Drop a declared column from ``read_table`` output if no record at ``path`` has that field.

    The check short-circuits on the first non-null value. Only an all-null column requires schema
    inference, to distinguish explicit nulls from a missing field.
    """
    if not rows.select(column).dropna().isEmpty():
        return rows
    source_columns = _create_reader(rows.sparkSession, fmt).load(path).columns
    return rows if column in source_columns else rows.drop(column)


def _to_json_arrays(rows: DataFrame) -> DataFrame:
    """Serialize rows as one pretty-printed JSON array per Arrow batch to keep array size bounded."""

    def wrap_in_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = ",\n".join(batch.column(0).to_pylist())
            yield pa.record_batch({"value": [f"[\n{records}\n]"]})

    records = rows.select(
        to_json(struct("*"), {**_LOSSLESS_JSON_OPTIONS, "pretty": "true"})
    )
    return records.toDF("record").mapInArrow(wrap_in_json_arrays, "value string")


@contextmanager
def _guard_table_folder(folder: Location) -> Iterator[None]:
    """Reject a non-empty folder with no ownership marker; add the marker even if the write fails."""
    marker = folder / _OWNERSHIP_MARKER_FILE
    # A killed write has already deleted the marker and leaves only Spark's staging folder.
    if not marker.exists() and (
        unmanaged_entries := set(folder.names(enough=2)) - {"_temporary"}
    ):
        raise OutputConflictError(
            f"Won't replace {folder.path}: it holds {min(unmanaged_entries)} and no file {_OWNERSHIP_MARKER_FILE}"
        )
    try:
        yield
    finally:
        marker.write_text(_OWNERSHIP_MARKER_TEXT)


def write_table(
    rows: DataFrame, path: str, fmt: str = PARQUET, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    The folder must be new or empty, or contain the ownership marker this function writes. With
    ``partition_by`` the rows are rebalanced first, so that small partitions produce few files and
    large ones are split across many tasks.
    """
    _check_format(fmt)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if fmt == JSON_ARRAYS:
        if partition_by:
            raise ValueError("JSON array files can't be written in partition folders")
        writer = (
            _to_json_arrays(rows).write.format("text").option("maxRecordsPerFile", 1)
        )
    else:
        writer = (
            rows.write.format(fmt)
            .partitionBy(*partition_by)
            .options(**_LOSSLESS_JSON_OPTIONS)
        )
    writer = writer.options(partitionOverwriteMode="static", **_SUCCESS_MARKER_OPTIONS)
    with _guard_table_folder(Location(rows.sparkSession, path)):
        writer.mode("overwrite").save(path)
    return read_table(rows.sparkSession, path, rows.schema, fmt)


def append_table(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append rows to a Parquet table, matching columns by name, and return the full table."""
    rows.select(*schema.names).to(schema).write.mode("append").parquet(path)
    return read_table(rows.sparkSession, path, schema)
