"""Minimal Hadoop FileSystem wrappers that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# On local disk Hadoop writes a .crc sidecar for each file, although Parquet pages have their own checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._here = self._fs.makeQualified(self._as_path(path))
        self.path = self._here.toString()

    @property
    def write_options(self) -> dict[str, str]:
        """Parquet writer options for this folder's file system."""
        return _WITHOUT_CHECKSUM_FILES if self.path.startswith("file:") else {}

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.globStatus(self._child(pattern))
        )
        # Fetch all paths as one "{path,path}" string to avoid a Py4J round trip per path.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(name[:-1] for name in listing.split(f"{self.path}/")[1:])

    def stamp(self) -> str | None:
        """Return a change-detection fingerprint (size, file count, mtime), or None if the path does not exist."""
        if not self._fs.exists(self._here):
            return None
        summary = self._fs.getContentSummary(self._here)
        status = self._fs.getFileStatus(self._here)
        return f"{summary.getLength()}/{summary.getFileCount()}/{status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subfolder to a new path within this folder."""
        target_path = self._child(new_name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._child(name), target_path):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make(self) -> None:
        if not self._fs.exists(self._here):
            self._fs.mkdirs(self._here)

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder under `parent_dir`, deleted by `remove` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._here)

    def remove(self) -> None:
        self._fs.delete(self._here, True)
        self._fs.cancelDeleteOnExit(self._here)
