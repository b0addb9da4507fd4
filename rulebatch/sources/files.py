"""File operations for publishing tables on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, for callers that treat scheme-less paths as local."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths created by this process."""
        self._system.delete(self._path(path), True)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(f"{folder}/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def revision(self, path: str) -> tuple[int, int] | None:
        """Return ``(mtime, size)`` for change detection, or None for object store directories."""
        status = self._system.getFileStatus(self._path(path))
        revision = status.getModificationTime(), status.getLen()
        return revision if any(revision) else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"cannot create {path}")
