"""Distribute this package so that Python workers on all executors can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from meterlake.session import new_workspace_path
from meterlake.sources.files import SharedPath

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "meterlake-code.zip"


def ship_package(spark: SparkSession) -> None:
    """Ship the zipped package to the executors through shared storage, once per application.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in _PACKAGE.rglob("*.py"):
            archive.write(file, file.relative_to(_PACKAGE.parent))
    archive_path = SharedPath(spark, new_workspace_path(spark, "code")) / _ARCHIVE
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(archive_path))
