"""Distribute this library so that Python workers can import it on executors where it is not installed."""

from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from reelmart.sources.files import Folder
from reelmart.sources.scratch import get_app_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless it is already a ``--py-files`` archive."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, get_app_scratch_dir(spark))
    archive_name = f"{_PACKAGE_DIR.name}-{sc.applicationId}.zip"
    folder.publish(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder.location}/{archive_name}")
    _shipped_contexts.add(sc)
