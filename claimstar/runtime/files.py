"""Read and write small metadata files on any file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_of(self._path, name)

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or ``None`` if there is no match."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def describe(self, pattern: str) -> list[str]:
        """Return the path, modification time, total size and file count of each file or directory matching a glob."""
        return [
            f"{status.getPath()} {status.getModificationTime()} {self._fs.getContentSummary(status.getPath())}"
            for status in self._matching(pattern)
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def rename(self, old_name: str, new_name: str) -> None:
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(old_name), target
        ):
            raise FileExistsError(str(target))
