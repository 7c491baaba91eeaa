"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing file."""
    fs, path = _resolve(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified form of `location`, with its scheme and absolute path."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically. Raises FileExistsError if it already exists.

    On local disk and HDFS, only one of two concurrent writers succeeds. On an object store, both may succeed.
    """
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A hard link fails if the target exists, whereas a local rename would overwrite it.
            os.link(*(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path)))
        elif fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        fs.delete(temp_path, False)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, path = _resolve(spark, folder)
    fs.delete(path, True)


def remove_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, path = _resolve(spark, folder)
    fs.deleteOnExit(path)


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
