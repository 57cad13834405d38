"""Versioned tables stored as immutable Parquet directories.

Plain Parquet has no transactions, so every write goes to a new numbered directory and is committed by a marker file
under `_commits/`. An interrupted job therefore leaves the previous version readable, and readers never see a partial
write. Nothing is overwritten or deleted; `superseded` lists the directories that can be cleaned up.

A commit marker is named by its version number alone, so only one of two concurrent writers can create it. It lists the
directories in that snapshot of the table, so neither readers nor writers ever list the version history.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Generic, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import BooleanType, StructField, StructType

from reelspark.session import map_concurrently
from reelspark.sources.batches import safe_folder_name
from reelspark.sources.location import Location

# Version kinds: a full snapshot, the delta of one write, or all deltas since the last full snapshot, compacted.
FULL = "full"
CHANGES = "changes"
COMPACTED_CHANGES = "folded"

_FULL_REWRITE_RATIO = 0.25

Parts = TypeVar("Parts")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in schema order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(1).limit(0), schema)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because a concurrent write committed first."""


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    folder: Location

    @classmethod
    def of(cls, folder: Location) -> Version:
        number, kind, _ = folder.name.split("-")
        return cls(int(number), kind, folder)


class VersionStore:
    """Manages the version directories and commit log of one dataset, export or model."""

    def __init__(self, root: Location):
        self.root = root
        self._markers = root / "_commits"

    def _marker(self, number: int) -> Location:
        return self._markers / f"{number:010d}"

    def _attempts(self, batch: str) -> Location:
        return self._markers / "batches" / safe_folder_name(batch)

    def _last_number(self) -> int:
        """Find the highest marker number by exponential search, which relies on markers being numbered without gaps."""
        upper = 1
        while self._marker(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._marker(n).exists(),
            )
            - 1
        )

    def _live_at(self, number: int) -> list[Version]:
        for candidate in range(number, 0, -1):
            # A marker without a trailing newline was only partially written and is not a valid commit.
            if (manifest := self._marker(candidate).text()).endswith("\n"):
                return [Version.of(self.root / name) for name in manifest.split()]
        return []

    def live(self, max_version: int | None = None) -> list[Version]:
        """Return the versions a reader needs: the latest full snapshot and the deltas after it."""
        last_number = self._last_number()
        return self._live_at(
            last_number if max_version is None else min(max_version, last_number)
        )

    def latest(self, max_version: int | None = None) -> Version:
        versions = self.live(max_version)
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been saved under {self.root.path} yet"
            )
        return versions[-1]

    def number_of(self, batch: str | None) -> int | None:
        """Return the number of the version that committed `batch`, or None if it has not been committed."""
        for attempt in self._attempts(batch).children() if batch else ():
            version = Version.of(self.root / attempt.name)
            if version in self.live(version.number):
                return version.number
        return None

    def superseded(self) -> list[Location]:
        """List the directories, committed or not, that predate the latest version and are not referenced by it."""
        live = {version.folder.name: version.number for version in self.live()}
        latest = max(live.values(), default=0)
        unused = (
            (folder.name.partition("-")[0], folder)
            for folder in self.root.children()
            if folder.name not in live
        )
        return [
            folder
            for number, folder in unused
            if number.isdigit() and int(number) < latest
        ]

    @contextmanager
    def new(self, kind: str = FULL, batch: str | None = None) -> Iterator[Location]:
        """Yield a new directory to write to, and commit it as the latest version only if the block succeeds."""
        self._markers.make_folder()
        number = self._last_number() + 1
        folder = self.root / f"{number:010d}-{kind}-{uuid4().hex[:8]}"
        marker = self._marker(number)
        yield folder
        previous_versions = [] if kind == FULL else self._live_at(number - 1)
        folder_names = [
            version.folder.name
            for version in previous_versions
            if kind == CHANGES or version.kind == FULL
        ]
        if batch:
            (self._attempts(batch) / folder.name).create_file()
        try:
            marker.create_file(" ".join([*folder_names, folder.name]) + "\n")
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job has written to {self.root.path} meanwhile; run this one again"
            ) from error

    def in_use(self) -> bool:
        """Return whether the root holds versions, committed or not, rather than plain files."""
        return self._markers.exists()


class Table:
    """A versioned table that supports overwrite and append.

    Writes with a `batch` ID are idempotent, so replaying a micro-batch is safe. An append writes only its own rows, as
    a delta. Once there are more than `max_layers` deltas they are compacted into one, and the whole table is rewritten
    only when their size exceeds `_FULL_REWRITE_RATIO` of the last full snapshot.
    """

    def __init__(self, root: Location, schema: StructType, max_layers: int = 256):
        self.spark = root.spark
        self.schema = schema
        self.max_layers = max_layers
        self.versions = VersionStore(root)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, by default the latest. Later writes do not affect the result."""
        return self._scan(self.versions.live(version), self.schema)

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        self._write(conform_to_schema(df, self.schema), FULL, batch)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        self._add_layer(conform_to_schema(df, self.schema), batch)

    def has_batch(self, batch: str | None) -> bool:
        return self.versions.number_of(batch) is not None

    def read_before(self, batch: str | None) -> DataFrame:
        """Read the table as it was just before `batch` was committed, or the latest version if it is uncommitted."""
        batch_version = self.versions.number_of(batch)
        return self.read(batch_version and batch_version - 1)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(version.folder.path for version in versions)
        )

    def _write(self, df: DataFrame, kind: str, batch: str | None) -> None:
        if not self.has_batch(batch):
            with self.versions.new(kind, batch) as folder:
                df.write.parquet(folder.path)

    def _full_and_layers(
        self, max_version: int | None = None
    ) -> tuple[list[Version], list[Version]]:
        live = self.versions.live(max_version)
        return [v for v in live if v.kind == FULL], [v for v in live if v.kind != FULL]

    def _add_layer(self, changes: DataFrame, batch: str | None) -> None:
        self._write(changes, CHANGES, batch)
        base, deltas = self._full_and_layers()
        if len(deltas) > self.max_layers:
            base_bytes, delta_bytes = (
                sum(version.folder.size() for version in group)
                for group in (base, deltas)
            )
            kind = (
                FULL
                if delta_bytes > base_bytes * _FULL_REWRITE_RATIO
                else COMPACTED_CHANGES
            )
            with self.versions.new(kind) as folder:
                self._folded(kind).write.parquet(folder.path)

    def _folded(self, kind: str) -> DataFrame:
        return (
            self.read()
            if kind == FULL
            else self._scan(self._full_and_layers()[1], self.schema)
        )


class KeyedTable(Table):
    """A merge-on-read table that supports upserts and deletes by key.

    Readers apply the deltas to the last full snapshot. Its files are sorted by key, so a key filter skips most Parquet
    pages.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        keys: Sequence[str],
        max_layers: int = 16,
    ):
        super().__init__(root, schema, max_layers)
        self.keys = list(keys)
        self._change_schema = StructType(
            [*schema.fields, StructField("deleted", BooleanType())]
        )

    def read(self, version: int | None = None) -> DataFrame:
        base, deltas = self._full_and_layers(version)
        base_df = self._scan(base, self.schema)
        if not deltas:
            return base_df
        unchanged_df = base_df.join(
            self._scan(deltas, self._change_schema), self.keys, "left_anti"
        )
        upserted_df = self._latest_changes(deltas).filter("deleted IS NOT TRUE")
        return upserted_df.select(*self.schema.names).unionByName(unchanged_df)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert the rows of `df`, fully replacing any existing rows with the same keys."""
        if self.versions.live():
            self.merge(df.withColumn("deleted", lit(False)), batch)
        else:
            self.replace(df.sortWithinPartitions(*self.keys), batch)

    append = upsert

    def merge(self, changes: DataFrame, batch: str | None = None) -> None:
        """Delete the keys whose `deleted` flag is true and upsert the remaining rows, in a single commit."""
        self._add_layer(conform_to_schema(changes, self._change_schema), batch)

    def _latest_changes(self, deltas: Sequence[Version]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas, self._change_schema)
        delta_dfs = (
            self._scan([v], self._change_schema).withColumn("layer", lit(v.number))
            for v in deltas
        )
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("layer"))
        )
        return (
            reduce(DataFrame.union, delta_dfs)
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("layer", "age")
        )

    def _folded(self, kind: str) -> DataFrame:
        df = (
            self.read()
            if kind == FULL
            else self._latest_changes(self._full_and_layers()[1])
        )
        return df.sortWithinPartitions(*self.keys)


class ModelStore(Generic[Parts]):
    """Versioned storage for a multi-table model or index. A version is visible only once all its tables are written."""

    def __init__(
        self, root: Location, model_factory: Callable[..., Parts], **schemas: StructType
    ):
        self.spark = root.spark
        self.versions = VersionStore(root)
        self._assemble = model_factory
        self._schemas = schemas

    def save(self, model: Parts) -> int:
        """Save the model as a new version and return its version number."""
        with self.versions.new() as folder:

            def write_table(name: str) -> None:
                conform_to_schema(
                    getattr(model, name), self._schemas[name]
                ).write.parquet((folder / name).path)

            map_concurrently(self.spark, write_table, self._schemas)
        return self.versions.latest().number

    def load(self, version: int | None = None) -> Parts:
        """Load the model as of `version`, by default the latest committed one."""
        folder = self.versions.latest(version).folder
        tables = {
            name: self.spark.read.schema(schema).parquet((folder / name).path)
            for name, schema in self._schemas.items()
        }
        return self._assemble(**tables)
