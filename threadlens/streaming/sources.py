"""Streaming sources for Parquet folders and stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.sources import schemas
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path

MAX_FILES_PER_BATCH = 2_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table_as_stream(
    tables: Tables, name: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least ``min_batches`` batches to backfill a streaming job.

    Streams read whole files, so a table with too few is first repartitioned into the shared folder.
    """
    spark = tables.spark
    location = tables.location(name)
    path = location.path
    n_files = location.count_files(enough=min_batches * MAX_FILES_PER_BATCH)
    if n_files < min_batches:
        n_files = min_batches * math.ceil(spark.sparkContext.defaultParallelism / 2)
        path = generate_folder_path(spark, name)
        tables.read(name).repartition(n_files).write.parquet(path)
    return read_parquet_stream(
        spark, path, schemas.TABLE_SCHEMAS[name], n_files // min_batches
    )
