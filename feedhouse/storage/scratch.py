"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedhouse.storage.filesystem import NO_SUCCESS_FILE_OPTIONS, ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}
_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the system temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, f"{root}/feedhouse-{uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.uri
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up when the enclosing :func:`temporary_tables` or the application exits."""
    return f"{_active_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block on exit, even if an exception is raised."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "temporary"))
    token = _active_scope.set(folder.uri)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives
    the planner an accurate size when it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
