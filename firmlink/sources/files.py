"""Helpers for folders and small files on any file system available through the session's Hadoop configuration."""

import hashlib
import re
import uuid
from collections.abc import Collection, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class ManagedFolders:
    """Tracks uniquely named folders for cleanup. An instance can only delete the folders it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Register and return a new folder path consisting of `prefix` and a random suffix."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame and register its checkpoint folder for cleanup."""
        checkpointed_df = df.checkpoint()
        self._made.add(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    def remove(self, but: Collection[str] = ()) -> list[str]:
        """Delete the tracked folders one at a time, except those in `but`, and return the deleted paths."""
        removed = sorted(self._made.difference(but))
        for folder in removed:
            fs, path = _get_fs_and_path(self._spark, folder)
            fs.delete(path, True)
            self._made.remove(folder)
        return removed


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a table's folder, or an empty list if the folder does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    # Fetch the paths as one string, "{path,path}", because one Py4J call per file is slow for large folders.
    joined = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(
            f",{joined}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[1:]
        )
        if joined
        else []
    )


def iterate_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and modification time in milliseconds of each file in a folder."""
    fs, path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName(), status.getLen(), status.getModificationTime()


def get_change_token(spark: SparkSession, location: str) -> str | None:
    """Return a token that changes after any write to a file or a table's files, or None if changes are undetectable.

    Tools can reset a file's mtime but not its ctime. Only locally mounted file systems expose the ctime, so no
    token is returned for any other file system.
    """
    if (local_path := to_local_path(qualify_path(spark, location))) is None or not Path(
        local_path
    ).exists():
        return None
    digest = hashlib.sha256()
    for path in sorted([Path(local_path), *Path(local_path).rglob("*")]):
        status = path.stat()
        digest.update(
            repr(
                (str(path), status.st_size, status.st_mtime_ns, status.st_ctime_ns)
            ).encode()
        )
    return digest.hexdigest()


def set_modification_time(spark: SparkSession, file_path: str, mtime_ms: int) -> None:
    """Set a file's modification time, in epoch milliseconds."""
    fs, path = _get_fs_and_path(spark, file_path)
    fs.setTimes(path, mtime_ms, -1)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def write_file_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create a small file, creating its parent folder if needed. Readers never see a partial write."""
    fs, path = _get_fs_and_path(spark, file_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"Another job has written {file_path}")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small file as text."""
    fs, path = _get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def to_local_path(location: str) -> str | None:
    """Convert a location returned by `qualify_path` to a local path, or return None if it is not local."""
    return location.removeprefix("file:") if location.startswith("file:") else None


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
