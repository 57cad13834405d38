"""Paths on any Hadoop-compatible file system. Handles only file metadata and small control files, never row data."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, as required by non-Spark readers."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[Location]:
        """List entries sorted by name, excluding hidden ones (`_*` and `.*`). Empty if the folder does not exist."""
        if not self.is_folder():
            return []
        names = sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def head(self, max_bytes: int = 2**31 - 1) -> bytes:
        """Read the first `max_bytes` bytes (the whole file by default), decompressing based on the file extension."""
        codec_factory_cls = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_cls(self._files.getConf()).getCodec(self._path)
        raw_stream = self._files.open(self._path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def text(self) -> str:
        """Read a small, uncompressed file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, text: str = "") -> None:
        """Write a new file, raising `FileExistsError` if it already exists."""
        try:
            output_stream = self._files.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.path) from error
            raise
        with closing(output_stream) as stream:
            stream.write(text.encode())

    def move_to(self, target: Location) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class OwnedFolder(Location):
    """A uniquely named folder created by this process. These are the only paths the library deletes."""

    @classmethod
    def under(cls, parent: Location, prefix: str) -> OwnedFolder:
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        folder.make_folder()
        return folder

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
