"""Helpers for running streaming queries with exactly-once batch commits."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadlens.errors import CheckpointMismatchError
from threadlens.sources.versioned import VersionedTable

MIN_CLUSTER_PARTITIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state partitioning settings for a streaming query.

    ``trigger`` holds the arguments for ``DataStreamWriter.trigger``. By default, the query
    processes all available data and then stops. ``state_partitions`` cannot change after the first
    run. It defaults to the session's shuffle partition count if set, otherwise to the number of
    cores, with a minimum of 200 on a cluster because some executors may not have registered yet.
    """

    trigger: Mapping[str, Any] | None = None
    state_partitions: int | None = None

    def partitions(self, spark: SparkSession) -> int:
        sc = spark.sparkContext
        min_partitions = 1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS
        configured = self.state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        return int(configured or max(min_partitions, sc.defaultParallelism))


AVAILABLE_NOW_SETTINGS = StreamSettings()


@dataclass(frozen=True)
class StreamingJob:
    """A running query and a function to ``read`` its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final_result(self) -> DataFrame:
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query retains the config it was started with."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(
    stream: DataFrame,
    folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
    growing_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each batch's new and updated rows to ``handle_batch``.

    Checkpoints are written under ``folder``. With ``growing_state``, state is stored in RocksDB
    rather than on the executor heap, unless the session config specifies otherwise.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(**(settings.trigger or {"availableNow": True}))
    )
    with _QUERY_START_LOCK:
        conf = {_SHUFFLE_PARTITIONS_KEY: str(settings.partitions(spark))}
        if growing_state:
            conf |= {
                name: spark.conf.get(name, value)
                for name, value in _ROCKSDB_STATE_STORE_CONF.items()
            }
        with _override_spark_conf(spark, conf):
            return writer.start()


def commit_once(table: VersionedTable, changes: DataFrame, batch_id: int) -> None:
    """Commit a batch as table version ``batch_id``, unless it was committed before a restart."""
    next_version = table.next_version()
    if batch_id == next_version:
        table.commit(changes)
    elif batch_id == next_version - 1:
        # Spark only commits a batch's state when its rows are consumed, so use the no-op sink.
        changes.write.format("noop").mode("append").save()
    else:
        raise CheckpointMismatchError(
            f"The stream is at batch {batch_id}, but {table.path} has taken {next_version} batches"
        )
