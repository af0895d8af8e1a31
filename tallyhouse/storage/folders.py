"""Parquet writer setup and file operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.functions.money import TOTAL_TYPE


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding off for totals, whose cardinality is too high to benefit."""
    total_cols = (name for name, dtype in df.dtypes if dtype == TOTAL_TYPE)
    return df.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in total_cols}
    )


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists.

        Concurrent writers are only detected where a rename fails on an existing target, as on HDFS and
        ADLS. On S3 or a local disk both may succeed, so the caller must ensure a single writer.
        """
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        self._files.delete(self._path, True)
