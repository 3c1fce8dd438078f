"""Utilities for file metadata and small control files on any Hadoop-compatible file system."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _new_java_object(spark: SparkSession, java_class: str, *args: object):
    return getattr(spark._jvm, java_class)(*args)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _new_java_object(spark, "org.apache.hadoop.fs.Path", path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_of(uri: str) -> str:
    """Normalize a file URI to a path. Spark reports URIs percent-encoded and with one or three slashes."""
    return unquote(uri).replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers that expand wildcards treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path, or 0 if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing contents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed text file, or None if it is empty."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    codecs = _new_java_object(
        spark,
        "org.apache.hadoop.io.compress.CompressionCodecFactory",
        file_system.getConf(),
    )
    stream = file_system.open(hadoop_path)
    try:
        if codec := codecs.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        reader = _new_java_object(spark, "java.io.InputStreamReader", stream, "UTF-8")
        return _new_java_object(spark, "java.io.BufferedReader", reader).readLine()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately. Safe to call more than once."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
