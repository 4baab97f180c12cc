"""Folder operations on the session's Hadoop file system, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[DataFrame], DataFrame]


class Folder:
    """A folder on any file system that the session can read and write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._entry(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern. Both are relative to this folder."""
        statuses = self._files.globStatus(self._entry(pattern))
        if not statuses:
            return []
        # Fetch the array as one string, "{<path>,<path>}", to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.uri()}/")[1:]

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._path_class(
            self._entry(name).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"cannot create {self.path}/{name}")


class _ScratchFolder(Folder):
    """A uniquely named temporary folder. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._entry(""), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._entry(""))


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightaudit-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = _ScratchFolder(spark, prefix)
    folder.remove_at_exit()
    return folder.uri()


def _write_and_reread(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back to avoid recomputing it.

    The files survive executor loss and give the optimizer accurate sizes for join selection.
    """
    spark = rows.sparkSession
    return _write_and_reread(spark, rows, create_scratch_folder(spark, "rows"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of :func:`materialize` whose files are deleted when the context exits."""
    folder = _ScratchFolder(spark, "staging")
    try:
        yield lambda rows: _write_and_reread(spark, rows, folder.path)
    finally:
        folder.remove()
