"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.files import ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _working_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    if shared_dir not in _application_folders:
        folder = ManagedFolder(spark, shared_dir, "tillscope")
        folder.remove_on_exit()
        _application_folders[shared_dir] = str(folder)
    return _block_folder.get() or _application_folders[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, cleaned up when the application or `scratch_block` exits."""
    return f"{_working_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete any scratch tables written within this context on exit."""
    folder = ManagedFolder(spark, _working_folder(spark), "block")
    token = _block_folder.set(str(folder))
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike `checkpoint()`, it
    allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    # Dictionary encoding would slow the write and make file sizes understate the in-memory size.
    df.write.option("parquet.enable.dictionary", False).options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
