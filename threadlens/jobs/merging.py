"""Upserts and incremental aggregates that track the latest fetch of each record.

Only strictly newer fetches are applied, so merges are idempotent and safe to retry after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.operators.joins import union_with_missing_columns
from threadlens.operators.records import (
    get_latest_comments,
    get_latest_videos,
    get_latest_items,
    get_new_or_updated_records,
)
from threadlens.sources import schemas
from threadlens.sources.pages import flatten_comment_pages, flatten_video_pages
from threadlens.sources.versioned import TOMBSTONE_COL, VersionedTable
from threadlens.sources.workspace import materialize, scratch_folder


class CurrentRecords:
    """A table with one row per ``key``, and the ``outcome`` of the last merge that changed it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self._key = key
        table_schema = StructType([*schema, StructField("outcome", StringType())])
        self.table = VersionedTable(spark, path, table_schema, [key])

    def start_with(self, records: DataFrame) -> None:
        """Initialize the table with one record per key, marked "kept". No-op if initialized."""
        if self.table.next_version() == 0:
            self.table.commit(records.withColumn("outcome", lit("kept")))

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert new or newer records, which must be unique by key, and return the table."""
        outcome = when(col("replaced").isNull(), "inserted").otherwise("updated")
        changes = get_new_or_updated_records(self.table.read(), records, self._key)
        self.table.commit(changes.withColumn("outcome", outcome))
        return self.table.read()


class CurrentTotals:
    """Incremental per-group counts of current records (``n_records``) and sums of ``sum_cols``.

    A ledger stores each record's contribution. Each change is first committed to the ledger, along
    with the contribution it replaces, and then applied to the totals of the affected groups.
    If a failure leaves the totals behind the ledger, they catch up on the next call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        group_ddl: str,
        sum_cols: Sequence[str] = (),
    ):
        self._key = key
        self._groups = StructType.fromDDL(group_ddl).names
        self._amounts = ["n_records", *sum_cols]
        totals_ddl = ", ".join(
            [group_ddl, *(f"{column} bigint" for column in self._amounts)]
        )
        entry_ddl = f"fetched_at timestamp_ltz, {totals_ddl}"
        ledger_ddl = f"{key} string, {entry_ddl}, replaced struct<{entry_ddl}>"
        self.ledger = VersionedTable(
            spark, f"{path}/ledger", ledger_ddl, [key], bucket_by=[key]
        )
        self.totals = VersionedTable(
            spark, f"{path}/totals", totals_ddl, self._groups, bucket_by=self._groups
        )

    def apply(self, records: DataFrame) -> None:
        """Update totals from records, one per key, with ``fetched_at``, group and sum columns."""
        value_cols = [*self._groups, *self._amounts]
        with_count = records.withColumn("n_records", lit(1))
        entries = with_count.select(self._key, "fetched_at", *value_cols)
        with scratch_folder(records.sparkSession) as scratch:
            # The entries are read twice, unless the ledger is still empty.
            if self.ledger.next_version() > 0:
                entries = materialize(entries, scratch)
            existing = self.ledger.read_matching(entries.select(self._key))
            self.ledger.commit(
                get_new_or_updated_records(existing, entries, self._key, value_cols)
            )
        for version in range(self.totals.next_version(), self.ledger.next_version()):
            self._carry_over(self.ledger.changes(version))

    def _carry_over(self, changes: DataFrame) -> None:
        additions = changes.select(*self._groups, *self._amounts)
        retractions = changes.dropna(subset="replaced").select(
            *(f"replaced.{column}" for column in self._groups),
            *((-col(f"replaced.{column}")).alias(column) for column in self._amounts),
        )
        deltas = union_with_missing_columns(additions, retractions)
        existing = self.totals.read_matching(deltas.select(*self._groups).distinct())
        sums = [F.sum(column).alias(column) for column in self._amounts]
        updated = (
            union_with_missing_columns(deltas, existing)
            .groupBy(*self._groups)
            .agg(*sums)
        )
        self.totals.commit(updated.withColumn(TOMBSTONE_COL, col("n_records") == 0))


def upsert_videos(
    path: str, video_pages: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert a run's video details into the table at ``path``, seeded from ``stored`` if new."""
    videos = CurrentRecords(
        video_pages.sparkSession, path, schemas.FETCHED_VIDEO, "video_id"
    )
    if stored is not None:
        videos.start_with(get_latest_videos(stored))
    return videos.merge(get_latest_items(flatten_video_pages(video_pages), "video_id"))


def upsert_comments(
    path: str, comment_pages: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Upsert a run's comments into the table at ``path``, seeded from ``stored`` if new."""
    spark = comment_pages.sparkSession
    comments = CurrentRecords(spark, path, schemas.FETCHED_COMMENT, "comment_id")
    if stored is not None:
        comments.start_with(get_latest_comments(stored))
    return comments.merge(
        get_latest_items(flatten_comment_pages(comment_pages), "comment_id")
    )


def refresh_monthly_stance(
    path: str,
    comment_pages: DataFrame,
    stored: DataFrame | None = None,
    vote: KeywordVote = CONFLICT_STANCE,
) -> DataFrame:
    """Apply a run to the monthly stance counts at ``path``, seeded from ``stored`` if new.

    Late-arriving comments are counted regardless of age, and edited comments move between groups.
    Only the affected groups are written, and previously processed text is not reread.
    """
    group_ddl = "year int, month int, stance string"
    counts = CurrentTotals(comment_pages.sparkSession, path, "comment_id", group_ddl)
    if stored is not None and counts.ledger.next_version() == 0:
        counts.apply(get_latest_comments(with_calendar(with_stance(stored, vote))))
    incoming = with_calendar(with_stance(flatten_comment_pages(comment_pages), vote))
    counts.apply(get_latest_items(incoming, "comment_id"))
    return counts.totals.read().withColumnRenamed("n_records", "n_comments")
