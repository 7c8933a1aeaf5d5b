"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import islice

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, enough: int | None = None) -> list[str]:
        """List this folder's entry names, limited to ``enough`` if given; empty if it doesn't exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in islice(statuses, enough)]

    def names_like(self, pattern: str) -> list[str]:
        """List this folder's entry names that match a glob pattern."""
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else []
        )
        return [status.getPath().getName() for status in statuses]

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def _data_files(self) -> Iterator:
        """Yield data files recursively, skipping names that start with ``_`` or ``.`` as Spark does."""
        root = self._files.makeQualified(self._path).toUri().getPath()
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            status = files.next()
            if not re.search(
                "/[_.]", status.getPath().toUri().getPath().removeprefix(root)
            ):
                yield status

    def count_files(self, enough: int) -> int:
        """Count data files recursively, stopping once the count reaches ``enough``."""
        return sum(1 for _ in islice(self._data_files(), enough))

    def row_groups_per_file(self) -> int:
        """Estimate the number of row groups per file from the first Parquet file."""
        first_file = next(self._data_files(), None)
        if first_file is None:
            return 0
        input_file_class = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_class = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(input_file_class.fromStatus(first_file, self._settings))
        ) as reader:
            return reader.getRowGroups().size()

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        temp_folder = self / f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_folder._path)
        try:
            yield temp_folder.path
        finally:
            self._files.delete(temp_folder._path, True)
