"""Intermediate tables in the folder that all executors share (``spark.checkpoint.dir``).

A written table cuts lineage, survives the loss of any executor, and tells Spark its true size, on
which the choice between a broadcast and a shuffle rests.
"""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from threadlens.errors import NoSharedFolderError
from threadlens.sources.files import read_spread, read_table
from threadlens.sources.filesystem import Location


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise NoSharedFolderError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="threadlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{_get_shared_root(spark)}/threadlens-{spark.sparkContext.applicationId}"


def generate_folder_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to this application's shared folder."""
    return f"{parent or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary folder for the tables of a loop or micro-batch, deleted on exit."""
    return Location(spark, _get_application_folder(spark)).temporary_folder()


def materialize(
    rows: DataFrame, scratch: str | None = None, spread: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so they can be reused without recomputation."""
    path = generate_folder_path(rows.sparkSession, "step", scratch)
    rows.write.parquet(path)
    return (read_spread if spread else read_table)(rows.sparkSession, path, rows.schema)


def materialize_with_metrics(
    rows: DataFrame, scratch: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with the named aggregate metrics."""
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unable to apply
    # MLlib binary classification models.
    materialized_df = materialize(rows, scratch)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()
