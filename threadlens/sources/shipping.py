"""Distribute this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from threadlens.sources.filesystem import Location
from threadlens.sources.workspace import generate_folder_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors through shared storage, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        archive = Location(spark, f"{generate_folder_path(spark, 'library')}.zip")
        archive.write_bytes(_build_package_archive())
        spark.sparkContext.addPyFile(archive.path)
        _shipped_app_ids.add(app_id)
