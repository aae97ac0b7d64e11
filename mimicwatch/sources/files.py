"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a unique directory name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[-12:]}"


class Location:
    """A path on a Hadoop file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    @property
    def physical_uri(self) -> str:
        """The URI resolved through any mount table. The path must exist."""
        return self._system.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def files(self, *prefixes: str) -> list[Location]:
        """List the files in this directory that start with any of the prefixes (non-recursive)."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(
            f"{{{','.join(prefixes)}}}*"
        )
        statuses = self._system.listStatus(self._path, glob_filter)
        paths = sorted(
            status.getPath().toString() for status in statuses if status.isFile()
        )
        return [Location(self._spark, path) for path in paths]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: str) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        destination = Location(self._spark, target)
        if destination.exists():
            raise FileExistsError(target)
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not rename {self.uri} to {target}")

    def move_folder(self, target: str) -> None:
        """Move a directory of files, or resume a partially completed move on an object store."""
        if not Location(self._spark, target).exists():
            self.rename(target)
            return
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            with suppress(FileExistsError):
                Location(self._spark, f"{self.uri}/{name}").rename(f"{target}/{name}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        uri = self.uri
        temp_file = Location(
            self._spark, f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.rename(uri)

    def write_text(self, text: str) -> None:
        """Write text to this file, overwriting any existing content."""
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_into(self, target: Location) -> None:
        """Copy this file to ``target``, overwriting any existing content."""
        streams = self._system.open(self._path), target._system.create(target._path)
        self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(*streams, 1 << 16, True)


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{generate_unique_name()}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
