"""File listing and small-file I/O via the Hadoop FileSystem API, supporting any path Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession

# Streams track files for `maxFileAge`, set here to the history retention period, and ignore older ones.
# The default would skip a file written a week before it was moved into the source directory.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "90d"}


def literally(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._resolve(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._resolve("")).toString()

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of files and directories matching a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def change_times(self, pattern: str) -> dict[str, int]:
        """Map each file or directory name matching a glob to its modification time, per the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in self._matching(pattern)
        }

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name. Never overwrites."""
        if self.exists(name) or not self._system.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def _matching(self, pattern: str) -> list:
        return (
            self._system.globStatus(
                self._hadoop_path(f"{literally(self.path)}/{pattern}")
            )
            or []
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
