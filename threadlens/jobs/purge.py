"""Cascading deletes for videos that were removed from the upstream service."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, every, lit

from threadlens.concurrency import run_concurrently
from threadlens.operators.joins import union_batches, salted_lookup
from threadlens.operators.ranking import first_per_key
from threadlens.sources import schemas
from threadlens.sources.pages import HTTP_FORBIDDEN, HTTP_NOT_FOUND, HTTP_OK
from threadlens.sources.versioned import VersionedTable
from threadlens.sources.workspace import materialize, scratch_folder

# Maps each table covered by a purge to its record ID column.
RECORD_IDS = {
    "videos": "video_id",
    "search_hits": "video_id",
    "video_comments": "comment_id",
    "comment_labels": "comment_id",
}


def find_removed_videos(comment_pages: DataFrame) -> DataFrame:
    """Return videos whose latest conclusive response was a 404, ignoring failed requests."""
    status = col("http_status")
    responses = comment_pages.filter(
        status.isin(HTTP_OK, HTTP_FORBIDDEN, HTTP_NOT_FOUND)
    )
    latest = first_per_key(
        responses, ["video_id"], [desc("fetched_at"), desc("page_id")]
    )
    return latest.filter(status == HTTP_NOT_FOUND).select("video_id")


def _delete(table: VersionedTable, ids: DataFrame) -> None:
    """Atomically rewrite the table without the rows matching ``ids``. No-op if none match."""
    stored = table.read()
    if (
        not stored.select(*ids.columns)
        .distinct()
        .join(ids, ids.columns, "left_semi")
        .isEmpty()
    ):
        table.replace(salted_lookup(stored, ids, ids.columns, "left_anti"))


class StoredCorpus:
    """The four versioned corpus tables under ``path``.

    Purged rows stay on disk until the directories not listed by ``live_folders`` are expired.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.tables = {
            name: VersionedTable(spark, f"{path}/{name}", schemas.TABLE_SCHEMAS[name])
            for name in RECORD_IDS
        }

    def start_with(self, seed_dfs: Mapping[str, DataFrame]) -> None:
        """Write the initial rows of each table that has no commits yet."""
        new_tables = [
            name for name, table in self.tables.items() if table.next_version() == 0
        ]
        run_concurrently(
            self._spark,
            *(partial(self.tables[name].commit, seed_dfs[name]) for name in new_tables),
        )

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.tables.items()}

    def purge(self, video_ids: DataFrame) -> None:
        """Delete the videos' rows and any comment labels that would be orphaned as a result.

        Labels are deleted first, while the comments linking them to the videos still exist, so an
        interrupted purge is safe to retry.
        """
        *video_tables, labels = self.tables.values()
        comments = self.tables["video_comments"].read().select("video_id", "comment_id")
        with scratch_folder(self._spark) as scratch:
            removed = materialize(video_ids, scratch)
            orphans = (
                salted_lookup(
                    comments, removed.withColumn("gone", lit(1)), ["video_id"], "left"
                )
                .groupBy("comment_id")
                .agg(every(col("gone").isNotNull()).alias("all_gone"))
                .filter("all_gone")
            )
            _delete(labels, materialize(orphans.select("comment_id"), scratch))
            run_concurrently(
                self._spark,
                *(partial(_delete, table, removed) for table in video_tables),
            )


def purge_removed_videos(
    path: str, comment_pages: DataFrame, stored: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Purge a run's removed videos from the corpus at ``path``, seeded from ``stored`` if new.

    Return the row counts before and after the purge for each table and record ID.
    """
    corpus = StoredCorpus(comment_pages.sparkSession, path)
    if stored is not None:
        corpus.start_with(stored)
    tables_before = corpus.read()
    corpus.purge(find_removed_videos(comment_pages))
    snapshots = (
        df.select(lit(name), RECORD_IDS[name], lit(is_after))
        for is_after, tables in ((False, tables_before), (True, corpus.read()))
        for name, df in tables.items()
    )
    after_purge = col("is_after")
    return (
        union_batches(
            *(df.toDF("table_name", "record_id", "is_after") for df in snapshots)
        )
        .groupBy("table_name", "record_id")
        .agg(
            count_if(~after_purge).alias("rows_before"),
            count_if(after_purge).alias("rows_after"),
        )
    )
