"""Scratch storage in the cluster's shared folder, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staymart.session import is_local
from staymart.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let downstream reads split a scratch table evenly, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_work_folders: dict[tuple[str, str], str] = {}
_work_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_work_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, falling back to the temp folder in local mode."""
    parent = _get_configured_folder(spark)
    if parent is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        parent = Path(tempfile.gettempdir()).as_uri()
    cache_key = (spark.sparkContext.applicationId, parent)
    with _work_folders_lock:
        if cache_key not in _work_folders:
            _work_folders[cache_key] = Folder(spark, parent).create_child_until_exit(
                "staymart-work"
            )
        return _work_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch files created in this context on exit. All results must be written out before then."""
    with Folder(spark, get_work_folder(spark)).temporary_child("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    return (
        f"{_scope_folder.get() or get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path. It is retained after exit only if a shared folder is configured."""
    return f"{_get_configured_folder(spark) or get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage, but later reads also get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
