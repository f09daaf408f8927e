"""File operations for publishing tables on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a regular file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, draft: str) -> None:
        """Create a file atomically by writing to the temporary path ``draft`` and renaming it."""
        stream = self._system.create(self._path(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        final_path = self._path(path)
        if self._system.exists(final_path) or not self._system.rename(
            self._path(draft), final_path
        ):
            raise FileExistsError(f"{path} was written by another job in the meantime")

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory created by this run."""
        self._system.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
