"""Distribute this library to Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from staymart.sources.files import Folder
from staymart.sources.scratch import get_work_folder

_ARCHIVE_NAME = "staymart-library.zip"

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to all current and future executors, once per application."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _lock:
        # If the library was imported from an archive, it was already submitted with the job.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = get_work_folder(spark)
        Folder(spark, folder).create_file(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(app_id)
