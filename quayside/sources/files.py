"""Utilities for small control files on any file system configured for the Spark session."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. ``path`` is absolute and includes the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        self._fs = input_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(input_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._hadoop_path(self.path)).hasNext()

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in lexicographic order, or None if nothing matches."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{literal_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False and change nothing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.exists(self._child(name)) and self._fs.rename(
            temp_path, self._child(name)
        ):
            return True
        self._fs.delete(temp_path, False)
        return False

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class FolderAllocator(Folder):
    """Allocates unique subdirectory names and tracks them, so cleanup deletes only its own directories."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: list[str] = []

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.append(name)
        return name

    def remove_all(self) -> None:
        while self._made:
            self._fs.delete(self._child(self._made.pop()), True)


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to the format used by ``Folder.path``."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
