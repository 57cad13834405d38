"""Storage layout of the service's tables, streams, exports and models under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelspark import schemas
from reelspark.functions.content import CONTENT_TYPES, LIKE_EVENTS
from reelspark.operators.catalog import union_catalog, union_content
from reelspark.operators.favorites import FAVORITE_KEY
from reelspark.operators.knowledge.cells import CellIndex
from reelspark.operators.knowledge.topics import SemanticIndex
from reelspark.operators.recommend.serving import Model
from reelspark.sources.feeds import EventStreams
from reelspark.sources.lake import EventLake, write_manifest
from reelspark.sources.location import Location
from reelspark.sources.scratch import new_scratch_folder
from reelspark.sources.tables import KeyedTable, ModelStore, Table, VersionStore

# The stream that user actions and backfilled likes are sent to.
ACTIVITY_STREAM = "activity-main"

_VERSIONED_AREAS = (
    "activity",
    "catalog",
    "dashboards",
    "exports",
    "favorites",
    "knowledge",
    "recommender",
)


def get_title_table(location: Location, content_type: str) -> KeyedTable:
    return KeyedTable(location, schemas.TITLES[content_type], ["imdb_id"])


def read_by_type(
    get_table: Callable[[str], Table],
    content_types: Iterable[str] = CONTENT_TYPES,
    version: int | None = None,
) -> DataFrame:
    """Union a dataset's per-content-type tables into one DataFrame with a `content_type` column."""
    return union_content(
        {
            content_type: get_table(content_type).read(version)
            for content_type in content_types
        }
    )


class Warehouse:
    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

        self.favorites = KeyedTable(
            root / "favorites/current", schemas.FAVORITES, FAVORITE_KEY
        )
        self.favorites_journal = KeyedTable(
            root / "favorites/journal", schemas.FAVORITES_JOURNAL, ["seq"]
        )

        self.streams = EventStreams(root / "streams")
        self.receipts = Table(root / "activity/receipts", schemas.RECEIPTS)
        self.lake = EventLake(root / "lake")
        self.enriched_likes = Table(
            root / "activity/enriched_likes", schemas.ENRICHED_LIKES
        )
        self.hourly_activity = KeyedTable(
            root / "activity/hourly",
            schemas.HOURLY_ACTIVITY,
            ["hour_start", "event_type"],
        )
        self.charts = Table(root / "dashboards/charts", schemas.CHARTS)
        self.daily_viewers = KeyedTable(
            root / "dashboards/daily",
            schemas.DAILY_VIEWERS,
            ["title", "content_type", "day"],
        )

        self.corpus = root / "exports/knowledge_base"
        self.chunks = KeyedTable(
            root / "knowledge/chunks", schemas.CHUNKS, ["chunk_id"]
        )
        self.entities = Table(root / "knowledge/entities", schemas.ENTITIES)
        self.links = KeyedTable(
            root / "knowledge/links", schemas.ENTITY_LINKS, ["chunk_id"]
        )
        self.unread_chunks = Table(
            root / "knowledge/unread_chunks", schemas.FAILED_CHUNKS
        )
        self.semantic_index = ModelStore(
            root / "knowledge/semantic_index",
            SemanticIndex,
            rarities=schemas.TERM_IDF,
            topics=schemas.TOPICS,
            chunks=schemas.EMBEDDED_CHUNKS,
            postings=schemas.POSTINGS,
        )
        self.champions = Table(root / "knowledge/champions", schemas.CHAMPION_LISTS)
        self.vector_index = ModelStore(
            root / "knowledge/vector_index",
            CellIndex,
            regions=schemas.CELL_REGIONS,
            members=schemas.CELL_MEMBERS,
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared scratch storage that lasts for the lifetime of the application."""
        return cls(new_scratch_folder(spark, "warehouse"))

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location that a streaming job resumes from on restart."""
        return self.root / "checkpoints" / job_name

    def superseded(self) -> list[Location]:
        """List the version directories that can be deleted once all reads started before the last write finish."""

        def find_superseded(folder: Location) -> list[Location]:
            store = VersionStore(folder)
            return (
                store.superseded()
                if store.in_use()
                else [
                    path
                    for child in folder.children()
                    for path in find_superseded(child)
                ]
            )

        return [
            path
            for area in _VERSIONED_AREAS
            for path in find_superseded(self.root / area)
        ]

    def titles(self, content_type: str) -> KeyedTable:
        return get_title_table(self.root / "catalog" / content_type, content_type)

    def catalog(self) -> DataFrame:
        return union_catalog(
            {
                content_type: self.titles(content_type).read()
                for content_type in CONTENT_TYPES
            }
        )

    def item_export(self, content_type: str) -> Location:
        return self.root / "exports/items" / content_type

    def manifest(self, content_type: str) -> Location:
        """Return a dashboard dataset's manifest location. If missing, create one that lists the type's likes folder."""
        manifest = self.root / f"dashboards/{content_type}.manifest.json"
        if not manifest.exists():
            write_manifest(manifest, [self.lake.folder_of(LIKE_EVENTS[content_type])])
        return manifest

    def likes(self, content_type: str) -> Table:
        return Table(self.root / "dashboards/likes" / content_type, schemas.LIKES)

    def items(self, content_type: str) -> Table:
        return Table(self.root / "recommender/items" / content_type, schemas.ITEMS)

    def interactions(self, content_type: str) -> Table:
        return Table(
            self.root / "recommender/interactions" / content_type, schemas.INTERACTIONS
        )

    def rejected_interactions(self, content_type: str) -> Table:
        return Table(
            self.root / "recommender/rejected" / content_type,
            schemas.REJECTED_INTERACTIONS,
        )

    def models(self, method: str, content_type: str) -> ModelStore[Model]:
        location = self.root / "recommender/models" / method / content_type
        return ModelStore(
            location, Model, neighbors=schemas.NEIGHBORS, popularity=schemas.POPULARITY
        )

    def served_model(self, method: str) -> Model:
        """Load the latest committed model for each content type and union them into one."""
        models = [
            self.models(method, content_type).load() for content_type in CONTENT_TYPES
        ]
        return reduce(
            lambda a, b: Model(
                a.neighbors.union(b.neighbors), a.popularity.union(b.popularity)
            ),
            models,
        )
