"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that Hadoop matches the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Inspects paths and reads or creates small files. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def size(self, uri: str) -> int:
        """Return the size of a file in bytes, given its URI from a Spark file listing."""
        return self._hadoop.getFileStatus(self._path(unquote(uri))).getLen()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def root(self) -> str:
        """Return the scheme and authority of the file system, e.g. ``hdfs://cluster``."""
        return self._hadoop.getUri().toString()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        if self.exists(path) or not self._hadoop.mkdirs(self._path(path)):
            raise FileExistsError(f"{path} exists already")

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a new file atomically by writing to a staging path and renaming it."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._hadoop.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"{path} has been written by someone else")
