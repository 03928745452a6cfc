"""Small-file I/O and directory listings via the Hadoop FileSystem API, so files can share the tables' storage."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tradegrain.errors import InputError, WriteConflict

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def locate(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way in every job."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_path(spark: SparkSession, base_dir: str, location: str) -> str:
    """Resolve a relative path against `base_dir`. Absolute paths are kept as they are."""
    return getattr(spark._jvm, _HADOOP_PATH_CLASS)(
        qualify_path(spark, base_dir), location
    ).toString()


def glob_paths(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the paths matching a glob pattern in name order, optionally limited to the final `last` matches."""
    statuses = _glob_statuses(spark, pattern)
    return [
        statuses[i].getPath().toString() for i in range(len(statuses))[-(last or 0) :]
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = locate(spark, location)
    if not file_system.exists(path):
        raise InputError(f"no file at {location}")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, content: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, temp_path = locate(spark, f"{location}.{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    rename_if_absent(spark, temp_path.toString(), location)


def rename_if_absent(spark: SparkSession, temp_location: str, location: str) -> None:
    """Rename a fully written file or directory to its final path. Raise `WriteConflict` if that path exists."""
    file_system, path = locate(spark, location)
    if file_system.exists(path) or not file_system.rename(
        locate(spark, temp_location)[1], path
    ):
        raise WriteConflict(f"{location} was written by another job")


def _glob_statuses(spark: SparkSession, pattern: str):
    file_system, path = locate(spark, pattern)
    return file_system.globStatus(path) or []
