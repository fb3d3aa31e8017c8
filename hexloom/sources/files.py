"""Access to small files and folders on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def find(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file or folder matching a glob pattern, keyed by relative path."""
        statuses = self._system.globStatus(self._new_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): self._size(
                status
            )
            for status in statuses
        }

    def _size(self, status) -> int:
        return (
            status.getLen()
            if status.isFile()
            else self._system.getContentSummary(status.getPath()).getLength()
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        target = self._new_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(target.toString())


class RunScopedFolder(Folder):
    """A uniquely named folder. It contains only the current run's output, so the run can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
