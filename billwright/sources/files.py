"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _entries(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return file_system.listStatus(
        hadoop_path, _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Iterate over the names in a directory that match a glob, fetching them lazily from the JVM."""
    return (entry.getPath().getName() for entry in _entries(spark, folder, pattern))


def count(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the directory entries that match a glob."""
    return len(_entries(spark, folder, pattern))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. The destination must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on one that the caller has just named and created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def fingerprint_files(spark: SparkSession, *paths: str) -> int | None:
    """Hash the metadata of the data files under ``paths`` to detect changes without opening them."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
