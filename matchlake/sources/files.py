"""Small-file I/O and directory listings on any file system available to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path accessed via Hadoop FileSystem with the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            raise FileExistsError(f"{target.path} was written by another run")

    def create_folder(self) -> "Location":
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)
        return self

    def create_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create_folder()
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a new, uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.create_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)
            self._system.cancelDeleteOnExit(temp_dir._path)
