"""Files that tasks write and read themselves, on any file system that Arrow can open."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def get_partition_file_stem() -> str:
    """A file stem for the running task's partition, the same in every attempt."""
    return f"part-{TaskContext.get().partitionId():08d}"


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears complete or not at all.

    Each attempt of a task writes its own hidden draft, so a lost or repeated one does no harm.
    """
    system, path = _locate(uri)
    folder = posixpath.dirname(path)
    draft = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def opened(uri: str) -> pa.NativeFile:
    """Open a file for random access. On a mounted file system it is memory-mapped."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    # Arrow knows Hadoop's s3a as s3, and wants what Hadoop leaves plain to be percent-encoded.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
