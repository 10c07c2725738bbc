"""Small-file I/O and directory listings on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path or URI accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def depth(self) -> int:
        return self._path.depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is not a directory."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        """Return the file's contents, or empty bytes if it does not exist."""
        if not self.exists():
            return b""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchFolder(SharedPath):
    """A temporary directory with a random name. This is the only path type that can be deleted."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent.spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
