"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

import os
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle

import forecourt

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(forecourt)


def attempt_file_name(extension: str) -> str:
    """Return a file name that sorts by partition ID and is unique to this task attempt."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}.{extension}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    """Create a file in `directory` and open it for writing."""
    fs, path = _resolve_filesystem(directory)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}", compression=None)


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file in `directory` for random-access reads."""
    fs, path = _resolve_filesystem(directory)
    return fs.open_input_file(f"{path}/{name}")


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    fs, resolved_path = _resolve_filesystem(path)
    return fs.open_input_stream(resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if not urlsplit(path).scheme:
        return FileSystem.from_uri(os.path.abspath(path))
    # Spark paths are not percent-encoded, and Hadoop uses s3a:// where PyArrow expects s3://.
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
