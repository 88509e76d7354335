"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace

_URL_PREFIX_PATTERN = "^[^/]*(//[^/]*)?"
_GLOB_CHAR_PATTERN = r"[][{}*?\\]"


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it doesn't exist."""
        if not self._files.exists(self._child(subfolder)):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )

    def path_of_scanned_file(self, url_column: str = "_metadata.file_path") -> Column:
        """Return each scanned row's file path relative to this folder, derived from ``url_column``."""
        depth = re.sub(_URL_PREFIX_PATTERN, "", self.path).rstrip("/").count("/")
        return regexp_replace(
            url_column, f"{_URL_PREFIX_PATTERN}(/[^/]*){{0,{depth}}}/", ""
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, which may include subfolders."""
        escaped_root = re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", self.path)
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists.

        Not safe as a lock: where rename overwrites, as on object stores, two concurrent writers can both succeed.
        """
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self, name: str) -> tuple[str, Callable[[], None]]:
        """Create a subfolder that is deleted on application exit. Return its path and a callback to delete it early."""
        folder = self._child(name)
        if self._files.exists(folder):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)

        def remove() -> None:
            self._files.delete(folder, True)
            self._files.cancelDeleteOnExit(folder)

        return folder.toString(), remove

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
