"""File system operations that Spark's readers and writers don't provide."""

import uuid
from contextlib import ExitStack, closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``. Supports any URI Spark can read."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path(directory))

    def make_temporary_folder(
        self, parent: str, exit_stack: ExitStack | None = None
    ) -> str:
        """Create a uniquely named temporary directory in ``parent``.

        Only that directory is deleted, when ``exit_stack`` closes or, by default, on application exit.
        """
        temp_dir = f"{parent}/dewline-scratch-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        if exit_stack is None:
            self._fs.deleteOnExit(self._path(temp_dir))
        else:
            exit_stack.callback(self._fs.delete, self._path(temp_dir), True)
        return temp_dir

    def rename(self, source: str, target: str) -> bool:
        """Rename a file or directory and return whether it succeeded."""
        return self._fs.rename(self._path(source), self._path(target))

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file; an existing one is never overwritten."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())
