"""Small-file access on any file system that Spark can read, for manifests and commit records."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's storage (HDFS, an object store or a local disk)."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size_bytes(self) -> int:
        """Return the total size of all files at or below this path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def child_names(self) -> list[str]:
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename_to(self, destination: "SharedPath") -> None:
        """Rename this path to `destination`, which must not already exist."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(str(destination))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, failing if it already exists."""
        folder, name = str(self).rsplit("/", 1)
        temp_path = SharedPath(self._spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename_to(self)


class ManagedFolder(SharedPath):
    """A folder with a unique generated name. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{timestamped_name(label)}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def timestamped_name(name: str) -> str:
    """Return a unique folder name that sorts by UTC time and ends with the sanitized `name`."""
    label = re.sub(r"[^A-Za-z0-9]+", "_", name)
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}_{label}"
