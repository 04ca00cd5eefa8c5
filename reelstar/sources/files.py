"""Metadata file operations on any file system Spark supports: local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    """Hadoop FileSystem wrapper for small files, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def absolute(self, location: str) -> str:
        """Return the fully qualified URI, including the scheme that a catalog requires."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self, location: str) -> str:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        self.publish(location, text.encode())

    def publish(self, location: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        fs, path = self._locate(location)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not publish {location}")
