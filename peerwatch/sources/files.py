"""Utilities for small metadata files stored on the same file system as the data."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"another writer has created {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's files and subfolders, without recursing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_same_path(spark: SparkSession, left_path: str, right_path: str) -> bool:
    resolved = [_resolve_hadoop_path(spark, path) for path in (left_path, right_path)]
    return (
        len(
            {
                file_system.makeQualified(path).toString()
                for file_system, path in resolved
            }
        )
        == 1
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash the file metadata under `paths` to detect changes without reading file contents."""
    return _list_file_metadata(spark, paths).agg(F.bit_xor(F.xxhash64("*"))).first()[0]


def get_file_versions(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each data file Spark would scan under `path`."""
    return {
        name: version for name, *version in _list_file_metadata(spark, [path]).collect()
    }


def _list_file_metadata(spark: SparkSession, paths: list[str]) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", F.unix_micros("modificationTime"))


class TemporaryFolder:
    """A temporary folder under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/peerwatch-{uuid.uuid4().hex}"
        self._file_system, self._located = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._located)
        self._file_system.deleteOnExit(self._located)

    def remove(self) -> None:
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)


class Journal:
    """A single-writer commit log of versioned JSON entries. The latest is the current state.

    Each entry is written after the data it describes, so an interrupted write is never recorded
    as committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.version = 0
        self.latest: dict = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest entry. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self.version, 1
        while step:
            if exists(self._spark, self._entry(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.version:
            entry = json.loads(read_text(self._spark, self._entry(version)))
            self.version, self.latest = version, entry

    def record(self, entry: dict) -> None:
        version = self.version + 1
        create_text_atomically(self._spark, self._entry(version), json.dumps(entry))
        self.version, self.latest = version, entry

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
