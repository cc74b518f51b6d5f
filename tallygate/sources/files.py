"""File utilities for any file system Spark supports: HDFS, object stores or local disk."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """List the sorted names of non-hidden entries, or ``[]`` if this is not a directory."""
        if not self.file_system.isDirectory(self.hadoop_path):
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int | None:
        """Return the byte size of this file, directory or glob, or ``None`` if nothing matches."""
        matches = self.file_system.globStatus(self.hadoop_path)
        if not matches:
            return None
        return sum(
            self.file_system.getContentSummary(m.getPath()).getLength() for m in matches
        )

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
