"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

import io
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from roomtide.storage.folders import Folder

_BUFFER_BYTES = 2**20


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write a file atomically, so partial output is never visible even if the task is retried."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = posixpath.join(folder, f"_draft-{uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, posixpath.join(folder, name))


def open_file(uri: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)
