"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


def join_path(directory: str, name: str) -> str:
    """Append ``name`` to a directory path or URI."""
    return f"{directory.rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._system.exists(self._path.suffix(f"/{relative_path}"))

    def entries(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, deleted or rewritten."""
        summary = self._system.getContentSummary(self._path)
        mtime = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self._path.toString()}:{summary.getFileCount()}:{summary.getLength()}:{mtime}"

    def write(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, destination: str) -> None:
        """Move this file or directory to ``destination``, which must not already exist."""
        target_path = self._new_path(destination)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path, target_path
        ):
            raise OSError(f"cannot move {self._path.toString()} to {destination}")

    def create_until_exit(self) -> None:
        """Create this directory, which must not already exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
