"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerwatch.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when its scope or the application ends."""
    folder = _scoped_folder.get()
    if folder is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, get_shared_folder(spark)
            )
        folder = _application_folders[app_id]
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Required for each micro-batch."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives
    downstream plans column pruning and accurate size statistics for choosing join strategies.
    """
    return _stored(df, new_scratch_path(df.sparkSession, label))


class IterationCheckpoint:
    """Checkpointed loop state. Each version is deleted once the next has been written."""

    def __init__(self, df: DataFrame, label: str):
        self._parent = new_scratch_path(df.sparkSession, label)
        self._folder: TemporaryFolder | None = None
        self.advance(df)

    def advance(self, df: DataFrame) -> None:
        """Replace the current checkpoint with `df`, which may be derived from it."""
        previous_folder, self._folder = self._folder, TemporaryFolder(
            df.sparkSession, self._parent
        )
        self.rows = _stored(df, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
