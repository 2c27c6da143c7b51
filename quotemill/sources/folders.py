"""File and folder operations using the Hadoop FileSystem API."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. It need not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._handle).toString()
        )

    def is_at(self, path: str | None) -> bool:
        return bool(path) and Folder(self.spark, path).absolute() == self.absolute()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        entries = self._file_system.globStatus((self / pattern)._handle) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._file_system.create(self._handle, False)) as stream:
            stream.write(bytearray(text.encode()))

    def create(self) -> None:
        self._file_system.mkdirs(self._handle)

    def rename(self, target: "Folder") -> None:
        """Move this folder or file to ``target``, which must not exist."""
        if not target.parent.exists():
            target.parent.create()
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._file_system.delete(self._handle, True)

    @property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
