"""Helpers for small files on any file system Spark is configured to use."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Lists, reads and writes marker and sidecar files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def stamp(self, path: str) -> list[int]:
        """Return the size, file count and modification time, used as a fingerprint to detect new data."""
        summary = self._system.getContentSummary(self._path(path))
        modified_at = self._system.getFileStatus(self._path(path)).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_at]

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> bool:
        """Atomically rename a staged file to its final path. Return False if that path already exists."""
        self._system.mkdirs(self._path(path).getParent())
        return not self.exists(path) and self._system.rename(
            self._path(staging_path), self._path(path)
        )

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory that the caller created in this application."""
        self._system.delete(self._path(path), True)
        self._system.cancelDeleteOnExit(self._path(path))
