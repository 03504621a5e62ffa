"""Read and write small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are resolved relative to its root."""

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str]
    ) -> None:
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in options.items():
            hadoop_conf.set(key, value)
        self._system = self._path_class(root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name``, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._qualified().depth()

    def is_same_as(self, other: Folder) -> bool:
        """Return whether both have the same fully qualified path. Symlinks are not resolved."""
        return self._qualified().toString().rstrip(
            "/"
        ) == other._qualified().toString().rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether a file or directory called ``name`` exists."""
        return self._system.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of all paths matching a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        target_path = self._locate(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {self.path(name)}")

    def _qualified(self) -> JavaObject:
        return self._system.makeQualified(self._locate(""))

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
