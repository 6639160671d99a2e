"""Scratch folders on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerferry.runtime import is_local
from ledgerferry.sources.paths import ManagedFolder

_written_in_scope: ContextVar[list[ManagedFolder]] = ContextVar("written_in_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path, never used before, under the shared folder named by `spark.checkpoint.dir`."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_target_path(spark: SparkSession, target: str | None) -> str:
    """Return a job's output path: `target`, or a new scratch path for a one-off run."""
    return target.rstrip("/") if target else new_scratch_path(spark, "job")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to shared storage so that it is computed once and survives executor loss."""
    folder = ManagedFolder(df.sparkSession, _get_scratch_root(df.sparkSession), "step")
    df.write.parquet(str(folder), compression=compression)
    if (scope_folders := _written_in_scope.get(None)) is not None:
        scope_folders.append(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the folders backing DataFrames from `materialize`. They must not be read again."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created inside the block."""
    scope_folders = []
    token = _written_in_scope.set(scope_folders)
    try:
        yield
    finally:
        _written_in_scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerferry"
