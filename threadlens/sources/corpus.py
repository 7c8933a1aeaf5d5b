"""Read and write the corpus: a dataset of videos and a dataset of their comments."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threadlens.concurrency import run_concurrently
from threadlens.errors import MissingInputError
from threadlens.sources import schemas
from threadlens.sources.files import (
    JSON_LINES,
    drop_column_if_absent,
    read_table,
    write_table,
)
from threadlens.sources.filesystem import Location

_STAGING = "saving"
_COMMITTED = "saved"


class Corpus(NamedTuple):
    videos: DataFrame
    comments: DataFrame


def read_corpus(
    spark: SparkSession, videos_path: str, comments_path: str, fmt: str = JSON_LINES
) -> Corpus:
    """Read both datasets with their declared schemas.

    The videos' ``published_at`` and the comments' ``text`` columns are dropped if absent from the
    files, so that downstream analysis skips the steps that depend on them.
    """
    videos = read_table(spark, videos_path, schemas.VIDEO, fmt)
    comments = read_table(spark, comments_path, schemas.COMMENT, fmt)
    return Corpus(
        drop_column_if_absent(videos, "published_at", videos_path, fmt),
        drop_column_if_absent(comments, "text", comments_path, fmt),
    )


@dataclass(frozen=True)
class CorpusFolder:
    """A folder that stores the ``videos`` and ``comments`` datasets as JSON Lines."""

    spark: SparkSession
    path: str

    @property
    def _videos(self) -> Location:
        return Location(self.spark, f"{self.path}/videos")

    @property
    def _comments(self) -> Location:
        return Location(self.spark, f"{self.path}/comments")

    @property
    def _status(self) -> Location:
        return Location(self.spark, f"{self.path}/_STATUS")

    def save(self, videos: DataFrame, comments: DataFrame) -> Corpus:
        """Overwrite both datasets and read them back.

        The save is not atomic, so the status file marks it as in progress until both writes finish.
        """
        self._status.write_text(_STAGING)
        saved_datasets = run_concurrently(
            self.spark,
            lambda: write_table(videos, self._videos.path, JSON_LINES),
            lambda: write_table(comments, self._comments.path, JSON_LINES),
        )
        self._status.write_text(_COMMITTED)
        return Corpus(*saved_datasets)

    def problem(self) -> str | None:
        """Return an error message if the corpus is missing or incomplete, otherwise None."""
        for dataset in (self._videos, self._comments):
            if not dataset.exists():
                return f"{dataset.path} is missing"
            if not (dataset / "_SUCCESS").exists():
                return f"{dataset.path} is only partly written"
        if self._status.exists() and self._status.read_text() != _COMMITTED:
            return f"the last save to {self.path} did not finish"
        return None

    def read(self) -> Corpus:
        error_message = self.problem()
        if error_message:
            raise MissingInputError(
                f"The corpus is not completely saved: {error_message}"
            )
        return read_corpus(self.spark, self._videos.path, self._comments.path)
