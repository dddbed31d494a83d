"""Distribute this package to the executors for the few jobs that run NumPy code there."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from earshot.jvm import qualify_path, write_file
from earshot.sources.storage import scratch_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    If the package was imported from an archive, assume it was already distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = qualify_path(spark, f"{scratch_path(spark)}.zip")
    write_file(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
