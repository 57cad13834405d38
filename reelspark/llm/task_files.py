"""Task-side writes and range reads of custom-format files on any filesystem that PyArrow supports.

File names are unique per task attempt, and a file is committed only once it is listed in a manifest. Spark commits the
manifest like any Parquet table, so orphaned files from failed or speculative tasks are never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from reelspark.sources.location import Location

_WRITE_BUFFER = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def unique_filename(prefix: str, extension: str) -> str:
    return f"{prefix}-{uuid4().hex}.{extension}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_WRITE_BUFFER
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access with `read_at(size, offset)`."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def commit_manifest(files_df: DataFrame, folder: Location) -> None:
    """Run the write tasks behind `files_df` and commit it as the manifest. Fails if a manifest already exists."""
    files_df.write.parquet((folder / "manifest").path)


def read_manifest(folder: Location, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet((folder / "manifest").path)
