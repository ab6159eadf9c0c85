"""Files on shared storage, as tasks see them. Arrow's file systems reach disks, HDFS and the object stores."""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    # Hadoop calls the same store s3a.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_random_access(path: str) -> pa.NativeFile:
    """A file whose ``read_at(length, offset)`` fetches just those bytes."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def create(path: str) -> pa.NativeFile:
    """A new file to write to, in a folder that is made if need be."""
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(location))
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def task_attempt_path(folder: str, suffix: str) -> str:
    """A path that no other task takes, nor another attempt of this one.

    A file counts only once the task that wrote it has succeeded and its path is in the job's manifest. What a lost
    or duplicate attempt leaves behind is never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
