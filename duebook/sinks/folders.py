"""Folder operations on any Hadoop-compatible file system."""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path resolved with the session's Hadoop configuration. Only metadata passes through the driver."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | os.PathLike) -> "Folder":
        return cls(spark, os.fspath(path).rstrip("/"))

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def create_until_exit(self) -> "Folder":
        """Create a temporary folder that is deleted when the application exits."""
        self.create_until_freed()
        return self

    def create_until_freed(self) -> Callable[[], object]:
        """Like :meth:`create_until_exit`, but return a cleanup callback that deletes the folder early."""
        fs, path = self._create_new()
        fs.deleteOnExit(path)
        return lambda: fs.delete(path, True)

    @contextmanager
    def create_for_a_while(self) -> Iterator["Folder"]:
        """Create a temporary folder that is deleted when the ``with`` block exits."""
        fs, path = self._create_new()
        try:
            yield self
        finally:
            fs.delete(path, True)

    def children(self, prefix: str = "") -> list["Folder"]:
        """List the subfolders whose names start with ``prefix``, sorted by name."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names if name.startswith(prefix)]

    def file_names(self) -> list[str]:
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def qualified_path(self) -> str:
        """Return the normalized, fully qualified path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def fingerprint(self) -> str:
        """Hash the path, size and modification time of every file under this folder, for change detection."""
        fs, path = self._resolve()
        listing, files = fs.listFiles(path, True), []
        while listing.hasNext():
            status = listing.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

    def move_to(self, target: "Folder") -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise (FileExistsError if target.exists() else OSError)(
                f"could not move {self.path} to {target.path}"
            )

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it. The file must not exist."""
        temp_file = self / f"{name}.{uuid.uuid4().hex[:8]}.draft"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to this folder as a new Parquet table and return the stored rows."""
        df.write.parquet(self.path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _create_new(self) -> tuple[JavaObject, JavaObject]:
        """Create the folder, failing if it exists so that cleanup never deletes pre-existing data."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        return fs, path

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
