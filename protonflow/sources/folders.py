"""Directory listing and small text file I/O on any file system accessible to Spark."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def names(self, subdir: str = "") -> list[str]:
        """What lies directly in the folder or a subfolder; nothing if that does not exist."""
        dir_path = self._locate(subdir)
        if not self._files.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(dir_path)
        )

    def file_stamp(self) -> str | None:
        """Return the size and modification time if the path is a file, otherwise ``None``."""
        status = self._files.getFileStatus(self._new_path(self.path))
        if not status.isFile():
            return None
        return f"{status.getLen()} bytes, modified at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file via a staging file so that readers never see a partial write."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or subdirectory by renaming it to ``name``.

        The rename is atomic on HDFS and POSIX file systems, but not on object stores.
        """
        target = self._locate(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(staging_name), target
        ):
            raise FileExistsError(f"another writer has made {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Only use on paths the caller created."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")
