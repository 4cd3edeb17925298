"""File utilities for any file system that Spark can access."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard. Tables are mostly IDs, which Snappy does not compress."""
    return df.write.option("compression", "zstd")


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob, relative to this directory and sorted alphabetically."""
        return [
            self._name(match)
            for match in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last path matching a glob, if any, without fetching the others from the JVM."""
        matches = self._system.globStatus(self._path(pattern))
        return self._name(matches[len(matches) - 1]) if matches else None

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"pending-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name}")

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()
