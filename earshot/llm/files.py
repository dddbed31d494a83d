"""Read and write binary files in shared storage from Spark tasks.

Paths use Spark's format, with a scheme that Arrow supports: file, hdfs, viewfs, s3, s3a, gs or abfs.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    file_system, path = _get_fs_and_path(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    file_system, path = _get_fs_and_path(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            yield sink
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _get_fs_and_path(location: str) -> tuple[FileSystem, str]:
    if location.startswith("/"):
        location = f"file:{location}"
    scheme, rest = location.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
