"""File utilities built on the Hadoop FileSystem API, supporting every scheme Spark can read."""

import threading
import uuid
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize the check and rename across threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory that may not exist yet. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.Predef")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._path_class(self.path))

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing.

        The paths are fetched from the JVM in a single Py4J call.
        """
        if not self.exists(name):
            return []
        paths = self._file_util.stat2Paths(self._fs.listStatus(self._locate(name)))
        joined = self._scala.genericWrapArray(paths).mkString("\n\n")
        return sorted(path.rpartition("/")[2] for path in joined.split("\n\n") if path)

    def usage(self, name: str) -> tuple[int, int]:
        """Return an entry's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._locate(name))
        return summary.getFileCount(), summary.getLength()

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_text_if_there(self, name: str) -> str | None:
        """Read a file that another process may move concurrently. Return None if it is missing."""
        try:
            return self.read_text(name)
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename a staged file or directory into place.

        Return False if the target already exists or another process has moved the staged entry.
        """
        target = self._locate(name)
        self._fs.mkdirs(target.getParent())
        with _RENAME_LOCK:
            if self._fs.exists(target) or not self.exists(staging_name):
                return False
            if self._fs.rename(self._locate(staging_name), target):
                return True
        if self._fs.exists(target) or not self.exists(staging_name):
            return False
        raise OSError(
            f"could not rename {self.child(staging_name)} to {self.child(name)}"
        )

    def move_all(self, names: Iterable[str], source: str, target: str) -> None:
        """Move the named entries from ``source`` to ``target`` using ``publish``."""
        for name in names:
            self.publish(f"{source}/{name}", f"{target}/{name}")

    def publish_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Atomically create a directory using ``write(path)``, unless it already exists."""
        if self.exists(name):
            return
        staging_name = f"drafts/{uuid.uuid4().hex}"
        write(self.child(staging_name))
        self.publish(staging_name, name)

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self.publish(staging_name, name)

    def _locate(self, name: str):
        return self._path_class(self.child(name))


class ScratchFolder(Folder):
    """A uniquely named directory owned by the current run, so its files are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def delete(self, path: str) -> tuple[int, int]:
        """Delete a subdirectory by its full path and return the file count and bytes freed."""
        name = path.removeprefix(f"{self.path}/")
        if name == path or ".." in name.split("/"):
            raise ValueError(f"{path} is not inside {self.path}")
        freed = self.usage(name)
        self._fs.delete(self._locate(name), True)
        return freed
