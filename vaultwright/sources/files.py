"""Read and write small metadata files on any file system available to the Spark session."""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def plain_path(uri: str) -> str:
    """Decode a file URI reported by Spark into the unescaped path that Spark accepts as input."""
    parts = urlsplit(uri)
    authority = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{authority}{unquote(parts.path)}"


class Folder:
    """A directory on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def remove(self, name: str) -> None:
        self._fs.delete(self._path(name), True)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> bool:
        """Atomically create a JSON file. Return False if the file already exists."""
        target_path = self._path(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._fs.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        if not self.location.startswith("file:"):
            return not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        # A POSIX rename would overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        return True
