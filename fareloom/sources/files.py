"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import secrets
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own output by using a random attempt ID.

    Spark stages task output under ``_temporary/<attempt>`` and commits everything it finds there.
    With the default attempt ID of 0, a job would also commit output left behind by a killed job.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )


@dataclass(frozen=True)
class StoragePath:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str
    within: StoragePath | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    def exists(self) -> bool:
        return self._system.exists(self._place)

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._place).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._place).toUri().toASCIIString()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self._hadoop("GlobFilter")(f"{prefix}*")
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._place, glob_filter)
        )

    def holds_data(self) -> bool:
        """Check recursively for a data file that Spark would read, stopping at the first match."""
        if not self.exists():
            return False
        entries = self._system.listStatusIterator(self._place)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")) and (
                entry.isFile() or (self / name).holds_data()
            ):
                return True
        return False

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._place).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._place)

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._place)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing to a hidden temporary file and renaming it."""
        temp_path = (
            StoragePath(self.spark, self.path.rpartition("/")[0], self)
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._place, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename to ``target``, which must not exist yet, creating parent directories as needed."""
        self._system.mkdirs(target._place.getParent())
        if not self._system.rename(self._place, target._place):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _place(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _system(self):
        if self.within:
            return self.within._system
        # The session-level Hadoop configuration includes storage credentials set via spark.conf.set.
        return self._place.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


class OwnedFolder(StoragePath):
    """A uniquely named directory created by this run. A run may delete only directories it owns."""

    @classmethod
    def create(cls, parent: StoragePath, prefix: str) -> OwnedFolder:
        folder = cls(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path, parent
        )
        folder.make_folder()
        return folder

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        self._system.delete(self._place, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._place)
