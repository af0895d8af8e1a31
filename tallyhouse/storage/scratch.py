"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.folders import Folder, parquet_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path below the folder that the cluster names in `spark.checkpoint.dir`."""
    return f"{_shared_root(spark).rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


class Scratch:
    """A temporary directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_shared_folder(spark, "scratch")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so that it is computed only once.

        This truncates the lineage like a checkpoint. It also gives Spark accurate size statistics,
        which determine whether a later join can broadcast the result.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        with freeing_shuffle_files(self._spark):
            parquet_writer(df).save(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self.path).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Run `Scratch.materialize` without cleanup, for results that a returned DataFrame still depends on."""
    return Scratch(df.sparkSession).materialize(df)
