"""Metadata operations on any file system that the session's Hadoop configuration can reach."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved through the Hadoop FileSystem API as it is in Spark."""

    def __init__(self, spark: SparkSession, *parts: str):
        self._spark = spark
        self.path = posixpath.join(*parts)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, self.path, name)

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the session."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_file = Location(
            self._spark, posixpath.dirname(self.path), f".draft-{uuid.uuid4().hex}"
        )
        try:
            stream = self._system.create(temp_file._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            temp_file.move_to(self)
        except Exception:
            temp_file._remove()
            raise

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _remove(self) -> None:
        self._system.delete(self._path, True)


class RunScopedFolder(Location):
    """A uniquely named folder. It holds only this run's files, so unlike other locations it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, parent, self.name)

    def discard(self) -> None:
        self._remove()

    def discard_entry(self, name: str) -> None:
        (self / name)._remove()

    def discard_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)
