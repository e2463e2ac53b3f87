"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_modification_time() -> Column:
    """Return the scanned file's modification time as a UTC ``timestamp_ntz``, like all other timestamps."""
    epoch_micros = F.unix_micros(F.col("_metadata.file_modification_time"))
    return F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


class Folder:
    """A folder on a Hadoop-compatible file system. Name arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path(name)).toString()

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or None if it isn't on a local or mounted file system."""
        uri = self._fs.makeQualified(self._path("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        """Check whether the named file or subfolder exists. Defaults to this folder."""
        return self._fs.exists(self._path(name))

    def create(self, name: str = "") -> None:
        """Create this folder, or the named subfolder, if it doesn't exist."""
        self._fs.mkdirs(self._path(name))

    @contextmanager
    def temporary_subfolder(self, hidden: bool = False) -> Iterator[str]:
        """Create a randomly named subfolder, yield its path, and delete it on exit."""
        name = f"{'_' if hidden else ''}scratch-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield f"{self.location}/{name}"
        finally:
            self._fs.delete(self._path(name), True)

    def _visible(self, folders: bool) -> list[str]:
        statuses = self._fs.listStatus(self._path("")) if self.exists() else []
        names = (
            status.getPath().getName()
            for status in statuses
            if status.isDirectory() == folders
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self) -> list[str]:
        """Return sorted subfolder names. As in Spark, hidden names starting with ``_`` or ``.`` are skipped."""
        return self._visible(folders=True)

    def files(self) -> list[str]:
        """Return sorted file names, skipping hidden files."""
        return self._visible(folders=False)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.uri(new_name))
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not move {self.uri(name)} to {self.uri(new_name)}.")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
