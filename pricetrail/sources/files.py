"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit, replace, unix_micros, url_decode

from pricetrail.functions.dates import EPOCH, timestamp_ntz_literal

# Schema of Spark's binaryFile source. Streaming reads must specify it explicitly.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default a file stream ignores files more than a week older than the latest it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}

# Hadoop's default local file system cannot open names with colons. Other schemes ignore these.
COLON_PATH_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileInfo(NamedTuple):
    path: str
    last_modified: datetime
    """Modification time in UTC."""
    length: int


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def decode_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded path or name from Spark's file metadata."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``. File streams accept globs but not single file paths."""
    parent, slash, basename = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{basename}}}"


def modified_at() -> Column:
    """Return the modification time of a :data:`BINARY_FILE_SCHEMA` row as TIMESTAMP_NTZ in UTC."""
    since_epoch = unix_micros("modificationTime") * expr("INTERVAL 1 MICROSECOND")
    return timestamp_ntz_literal(EPOCH) + since_epoch


class Location:
    """A path on shared storage. Use it for listings and small marker files, never table data."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def encoded(self) -> str:
        """Return the :meth:`absolute` URI, percent-encoded to match Spark's file metadata."""
        return (
            self._system.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if this is not a folder."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def files(self, skipping: str | None = None) -> Iterator[FileInfo]:
        """List files recursively, excluding the immediate subfolder named ``skipping``.

        As in Spark, files whose names start with a dot or an underscore are ignored.
        """
        for entry in self._entries():
            path = entry.getPath().toString()
            name = path.rpartition("/")[2]
            if entry.isDirectory():
                yield from (
                    Location(self.spark, path).files() if name != skipping else ()
                )
            elif name[0] not in "._":
                last_modified = EPOCH + timedelta(
                    milliseconds=entry.getModificationTime()
                )
                yield FileInfo(path, last_modified, entry.getLen())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._system.deleteOnExit(child._path)
        return child

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self, limit: int = 2**31 - 1) -> bytes:
        """Read up to ``limit`` bytes, decompressing if the file extension matches a codec."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        if self._system.getUri().getScheme() == "file":
            # Bypass Hadoop to support file names with colons (see COLON_PATH_OPTIONS).
            stream = getattr(jvm, "java.io.FileInputStream")(
                self._path.toUri().getPath()
            )
        else:
            stream = self._system.open(self._path)
        try:
            codecs = getattr(
                jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )(conf)
            if codec := codecs.getCodec(self._path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a new file in this folder."""
        target = self / name
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            raise FileExistsError(target.uri)

    def _entries(self) -> Iterable:
        return self._system.listStatus(self._path) if self.is_folder() else []
