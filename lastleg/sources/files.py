"""Marker file and directory listing utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches part files, plus the markers, checksums and staging output of Spark's committers.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+-.+|_.+|\..+\.crc|\.spark-staging-.+")


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself if ``name`` is omitted."""
        return self._fs.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern such as ``date=*/batch=3``."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it is missing."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(subdir))
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file. It has no content, so a partial write is impossible."""
        self._fs.create(self._at(name), True).close()

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. The destination must not exist."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not move {self / name} to {new_name}")


class TempFolder(Folder):
    """A uniquely named temporary directory under ``parent``. Unlike a plain ``Folder``, it can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._at(""), True)


def validate_overwrite_path(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> str:
    """Return ``path`` after checking that it contains only previous Spark output with the same partitioning.

    Spark's overwrite mode deletes everything in the target directory, so this guards against a mistyped path.
    """
    for name in Folder(spark, path).names():
        if (
            not _SPARK_OUTPUT_PATTERN.fullmatch(name)
            and name.partition("=")[0] != partition_column
        ):
            raise FileExistsError(
                f"{path} holds {name}, which is no earlier output, and is left as it is"
            )
    return path
