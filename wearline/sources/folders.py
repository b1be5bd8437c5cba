"""Helpers for small metadata files on any file system that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession


def sanitize_folder_name(text: str) -> str:
    """Encode arbitrary text as a single path segment, preventing nesting and path traversal."""
    if not text:
        raise ValueError("A name must not be empty.")
    return quote(text, safe="").replace(".", "%2E").replace("%", "+")


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


@dataclass(frozen=True)
class Folder:
    """A path in a Hadoop file system: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def absolute(self) -> "Folder":
        file_system, hadoop_path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(hadoop_path).toString())

    def unused_child(self) -> "Folder":
        return self / uuid.uuid4().hex

    def exists(self) -> bool:
        file_system, hadoop_path = self._resolve()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        file_system, hadoop_path = self._resolve()
        if not file_system.exists(hadoop_path):
            return []
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def make(self) -> None:
        file_system, hadoop_path = self._resolve()
        file_system.mkdirs(hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Move to ``target`` with a single rename. Raise ``FileExistsError`` if it exists."""
        file_system, hadoop_path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        file_system, hadoop_path = self._resolve()
        file_system.delete(hadoop_path, True)

    def read_json(self, name: str) -> dict:
        file_system, hadoop_path = (self / name)._resolve()
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        file_system, hadoop_path = temp_file._resolve()
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


@dataclass(frozen=True)
class CommitLog:
    """A log of atomic JSON commits, versioned from 1. The highest version is current."""

    folder: Folder

    def length(self) -> int:
        """Return the latest version, or 0 if empty. Binary search avoids listing a long log."""

        def is_missing(version: int) -> bool:
            return not (self.folder / f"{version}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its record, or ``(0, None)`` if the log is empty."""
        version = self.length()
        return version, self.folder.read_json(f"{version}.json") if version else None

    def publish(self, version: int, record: dict) -> None:
        """Commit ``record`` as ``version``. Fails if another writer already committed it."""
        self.folder.write_json(f"{version}.json", record)
