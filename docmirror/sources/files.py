"""Read and write small control files on any Hadoop-compatible file system."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop.Path(path).getFileSystem(self._conf)
        self._path = self._fs.makeQualified(self._hadoop.Path(path))
        self._scheme = self._path.toUri().getScheme()
        if self._scheme == "file":
            # Checksum sidecar files would make a control file unreadable after a manual edit.
            self._fs = self._hadoop.FileSystem.getLocal(self._conf).getRawFileSystem()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """List the names of the files and subdirectories in this directory."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def subfolders(self) -> list[str]:
        """List subdirectory names, or return an empty list if the path does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._write_draft(text)
        try:
            if not (
                self._link_from(temp_path) or self._fs.rename(temp_path, self._path)
            ):
                raise FileExistsError(self._path.toString())
        finally:
            self._fs.delete(temp_path, False)

    def replace(self, text: str) -> None:
        """Replace the file atomically so that readers never see a partial write."""
        temp_path = self._write_draft(text)
        if self._scheme != "file" and self._conf.get(
            f"fs.AbstractFileSystem.{self._scheme}.impl"
        ):
            self._overwrite_with(temp_path)
        elif not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not replace {self._path.toString()}")

    def _write_draft(self, text: str):
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
            stream.hsync()
        finally:
            stream.close()
        return temp_path

    def _link_from(self, temp_path) -> bool:
        """Create a hard link, since a local rename would overwrite. Return False if unsupported."""
        if self._scheme != "file":
            return False
        try:
            os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _overwrite_with(self, temp_path) -> None:
        """Rename via ``FileContext``, the only rename that can overwrite on HDFS-like systems."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._path.toUri(), self._conf
        )
        context.rename(temp_path, self._path, options)
