"""Atomic directory writes.

Data is written to a temporary directory that Spark's readers ignore and then renamed, so readers
never see a partial write. This requires a single writer at a time and a file system with atomic
directory renames. Existing data is never deleted or overwritten.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from forecourt.session import shared_folder

_NUMBER_WIDTH = 10


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return `out_dir` if set, otherwise a unique path for `job` in the shared directory."""
    return out_dir or f"{shared_folder(spark)}/forecourt/{job}-{uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. File system errors other than a missing path propagate."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def commit(
    spark: SparkSession, root: str, name: str, write: Callable[[str], None]
) -> str:
    """Call `write` on a temporary directory, rename it to `root/name` and return that path."""
    pending_path = f"{root}/_pending-{uuid4().hex}"
    final_path = f"{root}/{name}"
    write(pending_path)
    fs, source = _resolve_filesystem(spark, pending_path)
    _, destination = _resolve_filesystem(spark, final_path)
    if fs.exists(destination):
        raise FileExistsError(f"another writer has committed {final_path}")
    if not fs.rename(source, destination):
        raise OSError(f"could not commit {final_path}")
    return final_path


def commit_if_absent(
    spark: SparkSession, root: str, name: str, write: Callable[[str], None]
) -> None:
    """Commit `root/name` unless a previous attempt has already committed it."""
    if not exists(spark, f"{root}/{name}"):
        commit(spark, root, name, write)


def commit_next(
    spark: SparkSession,
    root: str,
    write: Callable[[str], None],
    label: str | None = None,
) -> str:
    """Commit a directory under `root` with the next sequence number."""
    existing_commits = commits(spark, root)
    sequence_number = (
        int(existing_commits[-1].rpartition("/")[2][:_NUMBER_WIDTH]) + 1
        if existing_commits
        else 1
    )
    name = str(sequence_number).zfill(_NUMBER_WIDTH)
    return commit(spark, root, f"{name}-{label}" if label else name, write)


def commits(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of the numbered commit directories under `root`, oldest first."""
    fs, pattern = _resolve_filesystem(spark, f"{root}/{'[0-9]' * _NUMBER_WIDTH}*")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        f"{root}/{status.getPath().getName()}"
        for status in statuses
        if status.isDirectory()
    )


def get_commit_label(path: str) -> str:
    """Return the label that `commit_next` assigned to the directory at `path`."""
    return path.rpartition("/")[2][_NUMBER_WIDTH + 1 :]


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
