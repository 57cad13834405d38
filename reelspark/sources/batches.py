"""Idempotent batch appends across multiple folders.

Readers of the streams and the lake, including non-Spark readers, discover files by listing folders. Spark's file sink
leaves output from failed tasks in place and relies on readers checking its metadata log, so each batch is instead
written to a staging folder and committed by rename.
"""

import hashlib
import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, sha2, when

from reelspark.sources.location import Location, OwnedFolder

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,99}"


def safe_folder_name_col(value: Column) -> Column:
    """Map each string to a unique, safe folder name: the value itself if safe, else a safe substring plus a hash."""
    safe_part = regexp_extract(value, _SAFE_NAME_PATTERN, 0)
    return when(safe_part == value, value).otherwise(
        concat(safe_part, lit("~"), sha2(value, 256))
    )


def safe_folder_name(value: str) -> str:
    """Return the safe folder name for a Python string, matching `safe_folder_name_col`."""
    match = re.search(_SAFE_NAME_PATTERN, value)
    safe_part = match.group() if match else ""
    return (
        value
        if safe_part == value
        else f"{safe_part}~{hashlib.sha256(value.encode()).hexdigest()}"
    )


def make_batch_name(job_name: str, batch_id: str | None) -> str:
    """Build a batch name from `batch_id` or a random ID, prefixed with the job name to avoid cross-job collisions."""
    return f"{job_name}-{batch_id or uuid4().hex}"


def append_batch(
    df: DataFrame, root: Location, batch_name: str, file_format: str, **options: str
) -> None:
    """Write each row under `<root>/<folder column>/<batch_name>/`, skipping folders that already have this batch."""
    staging = OwnedFolder.under(root, "_staging")
    try:
        df.write.partitionBy("folder").format(file_format).options(**options).save(
            (staging / "rows").path
        )
        for partition in (staging / "rows").children():
            target = (
                root
                / unquote(partition.name.removeprefix("folder="))
                / safe_folder_name(batch_name)
            )
            if not target.exists():
                partition.move_to(target)
    finally:
        staging.remove()
