"""Thin access to the cluster file system through Spark's Hadoop configuration.

Only the driver uses this, for small metadata files (schemas, commit markers)
and directory listings; data always moves through Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """The path as a URI with the scheme and host of its file system."""
        return str(self._fs.makeQualified(self._Path(path)).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def create_new(self, path: str, text: str) -> bool:
        """Write a small file only if it does not exist yet; False if it already does."""
        p = self._Path(path)
        if self._fs.exists(p):
            return False
        try:
            out = self._fs.create(p, False)
        except Exception:
            if self._fs.exists(p):  # another writer was first
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def write_bytes(self, path: str, data: bytes) -> None:
        """Write a small file (replacing none: the path must be new)."""
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            jvm = self._spark.sparkContext._jvm
            data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """Data files directly below ``path`` with their sizes (hidden files skipped)."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        out = []
        for s in self._fs.listStatus(p):
            name = str(s.getPath().getName())
            if s.isFile() and not name.startswith(("_", ".")):
                out.append((str(s.getPath().toString()), int(s.getLen())))
        return sorted(out)
