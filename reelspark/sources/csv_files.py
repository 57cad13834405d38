"""Read and write CSV, preserving quotes, commas, backslashes, line breaks and whitespace within fields."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft

from reelspark.schemas import build_schema, texts
from reelspark.sources.location import Location
from reelspark.sources.tables import VersionStore

# Follow RFC 4180. By default, Spark escapes with a backslash and trims fields on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps supplier headers to internal column names where they differ by more than case.
SUPPLIER_HEADERS = {
    "imdbID": "imdb_id",
    "Year": "release_year",
    "Language": "languages",
    "imdbRating": "imdb_rating",
    "imdbVotes": "imdb_votes",
    "Type": "title_type",
    "BoxOffice": "box_office",
    "TotalSeasons": "total_seasons",
    "Error": "error_text",
    "TIMESTAMP": "epoch_s",
    "time": "event_time",
}
_HEADER_TO_COLUMN = {header.lower(): name for header, name in SUPPLIER_HEADERS.items()}

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_PARTITION_ROW_BITS = 33
_ROW_BITS = 40
_HEADER_READER_THREADS = 16
_MAX_HEADER_BYTES = 1 << 16


class _Header(NamedTuple):
    names: tuple[str, ...]
    line_end: str


class InvalidCsvError(ValueError):
    """Raised when a CSV input is missing, is empty or lacks a required column."""


def _list_current_files(location: Location) -> list[Location]:
    """Recursively list the files at `location`, including only the latest version of a versioned export."""
    if not location.is_folder():
        return [location] if location.exists() else []
    store = VersionStore(location)
    entries = (
        [version.folder for version in store.live()[-1:]]
        if store.in_use()
        else location.children()
    )
    return [file for entry in entries for file in _list_current_files(entry)]


def _read_header(file: Location) -> _Header | None:
    """Parse the header, or return None for an empty file. Unnamed and duplicate columns get positional names."""
    match = re.search(
        r"([^\r\n]+)(\r\n|\r|\n)?",
        file.head(_MAX_HEADER_BYTES).decode("utf-8-sig", "replace"),
    )
    if not match:
        return None
    names: list[str] = []
    for position, raw_name in enumerate(next(csv.reader([match[1]]))):
        name = raw_name.strip().lower()
        name = _HEADER_TO_COLUMN.get(name, name)
        names.append(name if name and name not in names else f"column_{position}")
    return _Header(tuple(names), match[2] or "\n")


def _add_line_numbers(df: DataFrame, paths: list[str]) -> DataFrame:
    """Add a `line_no` column that increases monotonically within each file and across files in path order.

    Generated values are negative so that supplier-provided line numbers always sort after them.
    """
    # The unpartitioned window has one row per file (none are opened), the same size as Spark's own file listing.
    listing_df = (
        df.sparkSession.read.format("binaryFile")
        .load(paths)
        .selectExpr("_metadata.file_path AS _file")
    )
    file_numbers_df = listing_df.selectExpr(
        "_file", "row_number() OVER (ORDER BY _file DESC) AS _file_no"
    )
    line_no = col("_row") - shiftleft(col("_file_no").cast("long"), _ROW_BITS)
    return (
        df.join(file_numbers_df, "_file")
        .withColumn("line_no", line_no)
        .drop("_file", "_file_no", "_row")
    )


def read_csv(
    location: Location,
    required_columns: Sequence[str] = (),
    *,
    numbered: bool = False,
    suffix: str = "",
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or all files ending in `suffix` under a folder, using each file's own header.

    Columns are read as strings and empty fields as null. With `numbered`, rows get a numeric `line_no`, taken from
    that column if every file has it and derived from row position otherwise. Each file is read by a single task; pass
    `multiline=False` to let Spark split large files whose fields contain no line breaks.
    """
    files = [
        file
        for file in _list_current_files(location)
        if file.name.lower().endswith(suffix)
    ]
    if not files:
        raise InvalidCsvError(f"{location.path} is missing")
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        for file, header in zip(files, pool.map(_read_header, files)):
            if header:
                paths_by_header[header].append(file.path)
    if not paths_by_header:
        raise InvalidCsvError(f"{location.path} is empty")
    missing_columns = [
        name
        for name in required_columns
        if any(name not in header.names for header in paths_by_header)
    ]
    if missing_columns:
        raise InvalidCsvError(
            f"{location.path} lacks the column {', '.join(missing_columns)}"
        )

    needs_line_numbers = numbered and any(
        "line_no" not in header.names for header in paths_by_header
    )

    def read_file_group(header: _Header) -> DataFrame:
        reader = location.spark.read.schema(build_schema(**texts(*header.names)))
        df = reader.csv(
            paths_by_header[header],
            multiLine=multiline,
            lineSep=header.line_end,
            **_CSV_OPTIONS,
        )
        if needs_line_numbers:
            # A task's row count is smaller than a split's size in bytes, so this increases across a file's splits.
            row_pos = col(
                "_metadata.file_block_start"
            ) + monotonically_increasing_id() % (1 << _PARTITION_ROW_BITS)
            return df.withColumns(
                {"_file": col("_metadata.file_path"), "_row": row_pos}
            )
        return df

    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(read_file_group, paths_by_header),
    )
    if needs_line_numbers:
        return _add_line_numbers(df, [file.path for file in files])
    return df.withColumn("line_no", col("line_no").try_cast("long")) if numbered else df


def write_csv(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with headers to `folder`, which must not already exist."""
    df.write.partitionBy(*partition_by).csv(folder.path, **_CSV_OPTIONS)


def export_csv(
    df: DataFrame, export_root: Location, *, single_file: bool = False
) -> Location:
    """Publish `df` as the latest version of a CSV export and return the output folder.

    Set `single_file` for consumers that accept only one file. The entire export is then written by a single task.
    """
    with VersionStore(export_root).new() as folder:
        write_csv(df.repartition(1) if single_file else df, folder)
    return folder
