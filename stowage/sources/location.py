"""Path utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def normalize_uri(encoded_uri: str) -> str:
    """Convert a percent-encoded file URI reported by a scan to the format of `Location.uri`."""
    uri = urlsplit(encoded_uri)
    return f"{uri.scheme}:{uri.netloc and '//'}{uri.netloc}{unquote(uri.path)}"


def path_with_ancestors(path: str) -> list[str]:
    """Return the ancestor directories of ``path``, followed by the path itself."""
    return list(accumulate(path.split("/"), "{}/{}".format))


class Location:
    """A Hadoop file or directory path, used to manage metadata stored alongside the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Atomically move a fully written file or directory to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def erase(self) -> None:
        """Recursively delete this file or directory. Use only on paths the caller created in the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)
