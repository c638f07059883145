"""Read and write small files on any file system supported by Spark."""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from contextlib import closing
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems on which a rename is atomic and fails if its target exists.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "viewfs", "webhdfs", "abfs", "abfss")


def uri_to_path(file_uri: str) -> str:
    """Normalize a file URI to a decoded path.

    Spark reports files as percent-encoded URIs in varying formats, but expects unencoded paths when reading.
    """
    parts = urlsplit(file_uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class Folder:
    """A folder on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(self._path_of(path)).toString()

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path_of(self.uri)).getLength()

    def is_partitioned(self) -> bool:
        """Return whether the folder contains Hive-style `column=value` partitions."""
        return bool(self._fs.globStatus(self._child("*=*")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` if it already exists.

        The storage layer rejects conflicts atomically, using a hard link on local disk, a rename on HDFS, and
        a no-overwrite upload elsewhere. Object stores must support conditional writes for this to hold.
        """
        scheme = urlsplit(self.uri).scheme
        temp_name = f"_draft-{uuid.uuid4().hex}"
        if scheme != "file" and scheme not in _ATOMIC_RENAME_SCHEMES:
            self._create(name, text)
            return
        self._create(temp_name, text)
        try:
            if scheme == "file":
                os.link(
                    *(
                        self._child(file_name).toUri().getPath()
                        for file_name in (temp_name, name)
                    )
                )
            elif not self._fs.rename(self._child(temp_name), self._child(name)):
                raise FileExistsError(f"{self.uri}/{name} was written by someone else")
        finally:
            self._fs.delete(self._child(temp_name), False)

    def _create(self, name: str, text: str) -> None:
        try:
            with closing(self._fs.create(self._child(name), False)) as stream:
                stream.write(text.encode())
        except Py4JJavaError as error:
            if name in self:
                raise FileExistsError(
                    f"{self.uri}/{name} was written by someone else"
                ) from error
            raise

    def _child(self, name: str):
        return self._path_of(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary folder under `parent_dir`. This is the only folder type that can be deleted."""

    def __init__(self, spark: SparkSession, parent_dir: str, purpose: str) -> None:
        super().__init__(spark, f"{parent_dir}/pitchcast-{purpose}-{uuid.uuid4().hex}")

    def discard(self, keep: Collection[str] = ()) -> None:
        """Delete the folder or, if `keep` is non-empty, only the files not listed in `keep`."""
        if not keep:
            self._fs.delete(self._path_of(self.uri), True)
            return
        for entry in self._fs.listStatus(self._path_of(self.uri)):
            if entry.getPath().getName() not in keep:
                self._fs.delete(entry.getPath(), False)
