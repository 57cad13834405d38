"""Shared helpers for loading multiple CSV files, with per-file error isolation and line counts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from reelspark.schemas import LONG, build_schema, texts
from reelspark.sources.csv_files import InvalidCsvError, read_csv
from reelspark.sources.location import Location
from reelspark.sources.scratch import materialize
from reelspark.sources.tables import conform_to_schema, create_empty_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineCounts:
    succeeded: int = 0
    failed: int = 0
    error: str | None = None

    @property
    def total(self) -> int:
        return self.succeeded + self.failed

    def __str__(self) -> str:
        return (
            self.error
            or f"{self.succeeded} succeeded, {self.failed} failed, {self.total} in total"
        )


@dataclass(frozen=True)
class LoadReport:
    """Line counts per file, keyed by content type. Unreadable files have `error` set."""

    files: dict[str, LineCounts]

    @property
    def overall(self) -> LineCounts:
        files = self.files.values()
        return LineCounts(
            sum(file.succeeded for file in files), sum(file.failed for file in files)
        )


def read_files(
    files: Mapping[str, Location], columns: Sequence[str], is_valid: Column
) -> tuple[DataFrame, LoadReport]:
    """Union all readable files, adding `line_no` and `content_type`, and report how many lines satisfy `is_valid`."""
    spark = next(iter(files.values())).spark
    schema = build_schema(line_no=LONG, **texts("content_type", *columns))
    dfs = [create_empty_df(spark, schema)]
    counts = dict.fromkeys(files, LineCounts())
    for kind, file in files.items():
        try:
            df = read_csv(file, columns, numbered=True)
            dfs.append(
                conform_to_schema(df.withColumn("content_type", lit(kind)), schema)
            )
        except InvalidCsvError as exc:
            counts[kind] = LineCounts(error=str(exc))

    lines = materialize(reduce(DataFrame.union, dfs), "lines")
    counts_df = lines.groupBy("content_type").agg(
        count_if(is_valid), count_if(~is_valid)
    )
    for kind, succeeded, failed in counts_df.collect():
        counts[kind] = LineCounts(succeeded, failed)
    return lines, LoadReport(counts)


def log_report(loader_name: str, report: LoadReport) -> None:
    for kind, counts in report.files.items():
        log.log(
            logging.WARNING if counts.error else logging.INFO,
            "%s, %s: %s",
            loader_name,
            kind,
            counts,
        )
    log.info("%s, overall: %s", loader_name, report.overall)
