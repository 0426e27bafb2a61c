"""File utilities for any file system Spark can access: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._files.isFile(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file by renaming a staging file. Return False if the target already exists."""
        staging_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        self._files.mkdirs(target_path.getParent())
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._files.rename(staging_path, target_path):
            return True
        self._files.delete(staging_path, False)
        if not self.has(name):
            raise OSError(f"Cannot write {self.path}/{name}")
        return False

    def publish_folder(self, staging_dir: str, name: str) -> None:
        """Atomically rename a staging subfolder written by the caller to its final name."""
        if self.has(name) or not self._files.rename(
            self._child(staging_dir), self._child(name)
        ):
            raise OSError(f"Cannot write {self.path}/{name}")

    def delete(self, name: str) -> None:
        """Recursively delete a file or subfolder that the caller created in this run."""
        self._files.delete(self._child(name), True)
