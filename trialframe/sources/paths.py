"""Path utilities built on the same Hadoop FileSystem clients that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = resolve(spark, location)
    file_system.create(path).close()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as Spark would resolve it."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
