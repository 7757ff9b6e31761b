"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. Raise `FileNotFoundError` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. Fail if the target already exists."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fail if it already exists."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"another job has written {path}")
