"""Scratch storage in a folder shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InvalidInputError
from millrace.session import setting
from millrace.sources.folders import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the enclosing `scratch_scope` exits or otherwise at application exit."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark), f"millrace-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, invalidating any DataFrames that read from them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` to a scratch table that survives executor loss, and read it back.

    Uses Parquet rather than a checkpoint so that downstream reads can prune columns and the
    optimizer has size statistics.
    """
    return materialise_to_path(
        df, f"{create_scratch_folder(df.sparkSession, label)}/rows"
    )


def materialise_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back.

    The upstream shuffle files are not needed after the write, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**Folder(spark, path).write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InvalidInputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()
