"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from peerwatch.sources.files import TemporaryFolder, write_bytes
from peerwatch.sources.scratch import get_shared_folder

_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the source files into the shared folder and call `addPyFile`, once per application."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already distributed with `--py-files`.
    if app_id in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = (
        f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/peerwatch-sources.zip"
    )
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_application_ids.add(app_id)
