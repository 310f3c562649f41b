"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's storage, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._storage = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers without the Hadoop configuration."""
        return self._storage.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._storage.exists(self._handle)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._handle)
        )

    def data_files(self) -> dict[str, int]:
        """Return the name and size of each file in this directory that Spark would read."""
        entries = self._storage.listStatus(self._handle)
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def move_to(self, target: "Location") -> None:
        """Move this file, creating parent directories as needed. Fail if ``target`` exists."""
        self._storage.mkdirs(target._handle.getParent())
        if target.exists() or not self._storage.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._storage.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file containing ``text``. Fail if it already exists."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._storage.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._storage.rename(temp_file._handle, self._handle):
            temp_file.discard()
            raise FileExistsError(self.path)

    def create_until_exit(self) -> None:
        """Create a temporary directory that is deleted on application exit."""
        self._storage.mkdirs(self._handle)
        self._storage.deleteOnExit(self._handle)

    def discard(self) -> None:
        """Delete this path recursively. Only for temporary paths the caller created in this run."""
        self._storage.delete(self._handle, True)
