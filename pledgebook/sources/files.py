"""Directory and small-file operations on the file system Spark is configured to use."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop ``FileSystem`` operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._hadoop.Path

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def absolute_path(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM to fetch a large listing in a single Py4J call.
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, source_path = self.locate(source)
        target_path = self._path_class(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
