"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(posixpath.join(self.path, name))

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called ``name``."""
        return self._fs.isDirectory(self._child("")) and self._fs.exists(
            self._child(name)
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def subfolders(self, subpath: str = "") -> list[str]:
        """Return the sorted names of the non-hidden folders in this folder, or in ``subpath`` if given."""
        entries = self._fs.listStatus(self._child(subpath)) if self.has(subpath) else []
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified URI of this folder or of a path inside it."""
        return self._fs.makeQualified(self._child(name)).toString()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def first_line(self, name: str) -> str | None:
        """Return the first line of a possibly compressed UTF-8 file, or None if the file is empty."""
        path, io = self._child(name), self._jvm.java.io
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        ).getCodec(path)
        stream = (
            codec.createInputStream(self._fs.open(path))
            if codec
            else self._fs.open(path)
        )
        try:
            return io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or replace a small file by writing a temporary file and renaming it."""
        target = self._fs.makeQualified(self._child(name))
        temp_path = self._path_class(target.getParent(), f".{uuid.uuid4().hex}.draft")
        hadoop = self._jvm.org.apache.hadoop.fs
        # Bypass checksums, since a sidecar checksum file would need a second rename.
        is_checksum_fs = is_instance_of(
            self._gateway, self._fs, hadoop.ChecksumFileSystem
        )
        fs = self._fs.getRawFileSystem() if is_checksum_fs else self._fs
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not (target.toUri().getScheme() == "file" and fs.rename(temp_path, target)):
            rename_options = self._gateway.new_array(hadoop.Options.Rename, 1)
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(
                temp_path, target, rename_options
            )

    def rename(self, name: str, new_name: str) -> None:
        """Rename or move a file or subfolder within this folder."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        name = f"temporary_{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield posixpath.join(self.path, name)
        finally:
            self._fs.delete(self._child(name), True)
