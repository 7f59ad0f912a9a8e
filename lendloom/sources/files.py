"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

import posixpath
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return posixpath.join(folder, *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def source_folders(df: DataFrame) -> list[str]:
    """Return a DataFrame's input folders. For a stored table, these identify its version."""
    return sorted({posixpath.dirname(uri) for uri in df.inputFiles()})


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, uri: str, length: int) -> bytes:
    """Read up to ``length`` leading bytes of a file, given a ``DataFrame.inputFiles`` URI."""
    fs, hadoop_path = _locate(spark, unquote(uri))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a fully written file or folder to its final path, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise OSError(f"Could not create {path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all nodes resolve it alike."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_new_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder, which must not already exist, and return its qualified path."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder, which must not already exist, and delete it on application exit."""
    fs, hadoop_path = _locate(spark, make_new_folder(spark, folder))
    fs.deleteOnExit(hadoop_path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
