"""A versioned Parquet table with atomic commits.

Each commit writes only its changed rows to a new folder and becomes visible once its marker file
exists, so an interrupted write leaves the table unchanged. Every 16 versions are compacted into one
folder, every 16 of those are compacted again, and so on. This keeps read and write amplification
logarithmic in the number of versions. Concurrent writers are not supported.

    <path>/000007-000007-<id>/           rows inserted, updated or deleted in version 7
    <path>/000031-000016-<id>/           versions 16 to 31, compacted
    <path>/_commits/000007-000007-<id>   commit marker
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit, pmod
from pyspark.sql.types import StructType

from threadlens.operators.joins import lookup
from threadlens.operators.ranking import first_per_key
from threadlens.operators.skew import key_hash
from threadlens.sources.filesystem import Location

TOMBSTONE_COL = "_removed"
NUM_BUCKETS = 4_096
_VERSION_COL = "_version"
_BUCKET_COL = "_bucket"


class _Commit(NamedTuple):
    last: int
    first: int
    folder: str

    @classmethod
    def parse(cls, folder: str) -> "_Commit":
        last, first, _ = folder.split("-")
        return cls(int(last), int(first), folder)


class VersionedTable:
    """A versioned table that upserts rows by ``keys``, or appends them if no keys are given.

    With ``bucket_by``, rows are clustered by a hash of those key columns, so that
    ``read_matching`` can skip the row groups of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        merge_every: int = 16,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._merge_every = merge_every
        self._bucket_by = bucket_by
        self._markers = Location(spark, f"{path}/_commits")
        self._known = set(map(_Commit.parse, self._markers.names()))

    def _commits(self) -> list[_Commit]:
        """Return all commits, oldest first, refreshing the cached set incrementally."""
        commits = set(self._known)
        version = max((commit.last for commit in commits), default=0)
        while markers := self._markers.names_like(f"{version:06d}-*"):
            commits.update(map(_Commit.parse, markers))
            version += 1
        self._known = commits
        return sorted(commits)

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        return max((commit.last + 1 for commit in self._commits()), default=0)

    def live_folders(self, start_version: int = 0) -> list[str]:
        """Return the folders needed to read from ``start_version`` onward, oldest first."""
        widest_commits = {commit.last: commit for commit in reversed(self._commits())}
        folders = []
        version = max(widest_commits, default=-1)
        while version >= start_version:
            folders.insert(0, widest_commits[version].folder)
            version = widest_commits[version].first - 1
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        meta_schema = StructType.fromDDL(
            f"{TOMBSTONE_COL} boolean, {_VERSION_COL} bigint, {_BUCKET_COL} int"
        )
        reader = self.spark.read.schema(StructType([*self.schema, *meta_schema]))
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df if folders else df.limit(0)

    def _bucket(self, df: DataFrame) -> Column:
        return pmod(key_hash(df, self._bucket_by), NUM_BUCKETS).cast("int")

    def _write(self, start_version: int, end_version: int, df: DataFrame) -> None:
        is_deleted = col(TOMBSTONE_COL) if TOMBSTONE_COL in df.columns else lit(False)
        output_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            is_deleted.alias(TOMBSTONE_COL),
            lit(end_version).cast("bigint").alias(_VERSION_COL),
        )
        if self._bucket_by:
            output_df = output_df.withColumn(_BUCKET_COL, self._bucket(output_df))
            output_df = output_df.hint("rebalance", _BUCKET_COL).sortWithinPartitions(
                _BUCKET_COL
            )
        folder = f"{end_version:06d}-{start_version:06d}-{uuid.uuid4().hex}"
        output_df.write.parquet(f"{self.path}/{folder}")
        (self._markers / folder).write_text("")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(TOMBSTONE_COL)).select(*self.schema.names)

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [desc(_VERSION_COL)])

    def commit(self, changes: DataFrame) -> None:
        """Commit a version with at most one row per key. A true ``TOMBSTONE_COL`` is a delete."""
        version, span = self.next_version(), 1
        self._write(version, version, changes)
        while (version + 1) % (span * self._merge_every) == 0:
            span *= self._merge_every
        if span > 1:
            folders = self.live_folders(version + 1 - span)
            start_version = _Commit.parse(folders[0]).first
            df = self._scan(folders)
            merged = self._newest_rows(df) if self.keys else df.hint("rebalance")
            self._write(
                start_version,
                version,
                merged if start_version else self._present(merged),
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df`` as a new version."""
        self._write(0, self.next_version(), df)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        version_commit = max(
            commit for commit in self._commits() if commit.last == version
        )
        return self._present(self._scan([version_commit.folder]))

    def read(self) -> DataFrame:
        """Return the current snapshot. The base folder isn't shuffled if the deltas are small."""
        folders = self.live_folders()
        if not self.keys or len(folders) <= 1:
            return self._present(self._scan(folders))
        delta_df = self._scan(folders[1:])
        unchanged_df = lookup(self._scan(folders[:1]), delta_df, self.keys, "left_anti")
        return self._present(unchanged_df.unionByName(self._newest_rows(delta_df)))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which holds a subset of the key columns."""
        folders = self.live_folders()
        stored_df = self._scan(folders)
        if self._bucket_by and folders:
            buckets = keys_df.agg(collect_set(self._bucket(keys_df))).first()[0]
            buckets_sql = ", ".join(map(str, buckets or [-1]))
            stored_df = stored_df.filter(f"{_BUCKET_COL} IN ({buckets_sql})")
        matched_df = lookup(stored_df, keys_df, keys_df.columns, "left_semi")
        return self._present(
            matched_df if len(folders) <= 1 else self._newest_rows(matched_df)
        )
