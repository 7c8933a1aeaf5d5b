"""Readers for corpus tables, each stored as a ``<name>.parquet`` file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadlens.errors import MissingInputError
from threadlens.sources import schemas
from threadlens.sources.files import read_spread
from threadlens.sources.filesystem import Location
from threadlens.sources.pages import RawPages


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> Location:
        location = Location(self.spark, f"{self.folder}/{name}.parquet")
        if not location.exists():
            raise MissingInputError(
                f"Table {name} is missing: nothing at {location.path}"
            )
        return location

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table across all cores, even if it is small, for expensive per-row work."""
        return read_spread(
            self.spark, self.location(name).path, schemas.TABLE_SCHEMAS[name]
        )

    def raw_pages(self) -> RawPages:
        return RawPages(
            self.read("search_pages"),
            self.read("video_pages"),
            self.read("comment_pages"),
        )

    def read_checked(self, name: str) -> DataFrame:
        """Read a table, raising if a declared column is missing instead of reading it as null."""
        actual_cols = self.spark.read.parquet(self.location(name).path).columns
        missing_cols = [
            col for col in schemas.TABLE_SCHEMAS[name].names if col not in actual_cols
        ]
        if missing_cols:
            raise MissingInputError(
                f"Table {name} lacks the columns {', '.join(missing_cols)}"
            )
        return self.read(name)
