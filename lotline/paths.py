"""Access to the cluster's file systems from the driver and from executor tasks."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SharedPath:
    """A path resolved with the session's Hadoop configuration. Intended for small metadata files, not datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        raw_path = self._hadoop.Path(str(path))
        self._fs = raw_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def claimed(self) -> Iterator[None]:
        """Create this directory, which must not already exist, and delete it if the ``with`` block raises."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        try:
            yield
        except BaseException:
            self._fs.delete(self._path, True)
            raise

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create this file with the given text. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop.Path(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)


def as_uri(path: str) -> str:
    """Convert a path to a URI without a Spark session. A path with no scheme refers to a mounted file system."""
    return (
        path.rstrip("/")
        if re.match(r"[a-z][a-z0-9+.-]*:/", path)
        else f"file:{os.path.abspath(path)}"
    )


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve the ``uri`` of a ``SharedPath`` to an Arrow file system and path for use in a task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


@contextmanager
def atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file from a task, and rename it to ``uri`` once the write completes.

    A retried task rewrites the same content, so losing an executor leaves no partial file at ``uri``.
    """
    filesystem, path = task_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
