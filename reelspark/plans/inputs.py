"""Upstream job outputs, derived directly from the archive.

These use the same operators as the jobs but skip the intermediate files, so a query only processes the columns and
rows that it needs.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from reelspark.functions.content import CONTENT_TYPES, LIKE_EVENTS
from reelspark.operators.catalog import build_catalog, clean_titles, union_content
from reelspark.operators.events import parse_events
from reelspark.operators.favorites import import_favorites
from reelspark.operators.knowledge.retrieval import get_chat_questions
from reelspark.operators.likes import like_events
from reelspark.operators.recommend.datasets import (
    filter_valid_interactions,
    build_item_features,
)
from reelspark.sources.archive import Archive


class Inputs(Archive):
    def raw_catalog(self) -> dict[str, DataFrame]:
        return {
            content_type: self.table(f"raw_{content_type}")
            for content_type in CONTENT_TYPES
        }

    def catalog(self) -> DataFrame:
        return build_catalog(self.raw_catalog())

    def favorites(self) -> DataFrame:
        return import_favorites(self.table("favorite_imports"))

    def events(self, event_types: Collection[str] | None = None) -> DataFrame:
        return parse_events(self.feed("activity_stream").read(), event_types)

    def likes(self) -> DataFrame:
        return like_events(self.events(LIKE_EVENTS.values()))

    def interactions(self) -> DataFrame:
        return filter_valid_interactions(self.table("interactions"))

    def items(self) -> DataFrame:
        return build_item_features(
            union_content(
                {
                    content_type: clean_titles(raw_df, content_type)
                    for content_type, raw_df in self.raw_catalog().items()
                }
            )
        )

    def questions(self) -> DataFrame:
        return get_chat_questions(self.requests("chat"))
