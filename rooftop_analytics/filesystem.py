"""Folder listing and small text file I/O for any file system accessible to the Spark session."""

import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``. Unlike ``pathlib``, this preserves URI schemes."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow file system and path. For use inside Python tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


class Folder:
    """A folder accessed using the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, join(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._child()).toString()

    def below(self, name: str) -> "Folder":
        return Folder(self._spark, join(self.path, name))

    def exists(self, *parts: str) -> bool:
        """Return whether the folder, or the child path given by ``parts``, exists."""
        return self._fs.exists(self._child(*parts))

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._child()).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._fs.globStatus(
            self._hadoop_path(join(escape_glob(self.path), pattern))
        )
        return sorted(status.getPath().getName() for status in matches or [])

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._child())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(join(self.path, new_name))
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, *parts: str):
        return self._hadoop_path(join(self.path, *parts))
