"""Intermediate tables, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stopclock.errors import MissingInputError
from stopclock.sources import files

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def make_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`. It lasts until the application, or a `short_lived` block, ends."""
    if parent_folder := _scoped_scratch_folder.get():
        return f"{parent_folder}/{uuid.uuid4().hex}"
    return files.make_temporary_folder(spark, _get_scratch_root(spark))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch folders and tables created inside the block when it exits."""
    folder = make_scratch_folder(spark)
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        files.remove_folder(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame under `folder` (default: a new scratch folder) and read it back to truncate its lineage.

    Using Parquet preserves column pruning downstream and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{folder or make_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and row order.

    Useful for iterative algorithms that make hundreds of passes, as their tasks no longer include the upstream plan.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            files.make_temporary_folder(spark, _get_scratch_root(spark))
        )
    return df.checkpoint()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
