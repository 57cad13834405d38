"""Command-line interface. Run `python -m reelspark <command> --help` for a description of each job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelspark import schemas
from reelspark.functions.content import CONTENT_TYPES
from reelspark.jobs import activity, catalog, favorites, knowledge, recommender
from reelspark.jobs.file_loads import LoadReport
from reelspark.operators import search
from reelspark.operators.knowledge import chat, retrieval
from reelspark.operators.knowledge.encoders import get_configured_encoder
from reelspark.operators.knowledge.language import get_configured_model
from reelspark.operators.recommend import datasets, serving
from reelspark.plans.index import all_queries
from reelspark.session import create_session
from reelspark.sources.archive import INPUT_SCHEMAS
from reelspark.sources.feeds import Feed
from reelspark.sources.location import Location
from reelspark.streaming.activity import (
    enrich_likes,
    maintain_charts,
    maintain_hourly_activity,
)
from reelspark.streaming.catalog import maintain_catalog
from reelspark.streaming.events import (
    BUFFER_MB,
    BUFFER_SECONDS,
    consume,
    deliver_to_lake,
    publish_envelopes,
)
from reelspark.streaming.favorites import maintain_favorites
from reelspark.streaming.interactions import record_interactions
from reelspark.warehouse import (
    ACTIVITY_STREAM,
    Warehouse,
    read_by_type,
    get_title_table,
)

OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "a query that `list` shows",
    },
    "--archive": {"required": True, "help": "folder of the archived input tables"},
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--content-type": {"required": True, "choices": CONTENT_TYPES},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"help": "folder of the item export (default: inside the warehouse)"},
    "--table": {"help": "folder of the target table (default: inside the warehouse)"},
    "--single-file": {
        "action": "store_true",
        "help": "write the item export as one file",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no CSV field holds a line break, so large files can be split",
    },
    "--external": {
        "help": "Parquet table of an external catalog, which is asked before the stored one"
    },
    "--items": {"help": "CSV of items (default: the whole stored catalog)"},
    "--interactions": {
        "help": "CSV of interactions to import (default: keep the stored ones)"
    },
    "--movies": {"help": "CSV file of the movies"},
    "--series": {"help": "CSV file of the series"},
    "--sent-at": {
        "type": datetime.fromisoformat,
        "help": "ISO time to stamp on the records (default: now)",
    },
    "--batch": {"help": "a name for this input, which makes running it again harmless"},
    "--method": {
        "choices": sorted(recommender.SIMILARITY_METHODS),
        "default": recommender.EXACT,
    },
    "--stream": {
        "default": ACTIVITY_STREAM,
        "help": "name of the event stream (default: %(default)s)",
    },
    "--event-type": {"help": "return only events of exactly this type"},
    "--retention-hours": {
        "type": int,
        "help": "skip records this much older than the newest (default: read all)",
    },
    "--semantic": {
        "action": "store_true",
        "help": "retrieve through the index that `index-meaning` saved",
    },
    "--every": {
        "type": float,
        "default": BUFFER_SECONDS,
        "help": "seconds between batches (default: %(default)s)",
    },
    "--drain": {"action": "store_true", "help": "work off the backlog and stop"},
    "--buffer-mb": {
        "type": float,
        "default": BUFFER_MB,
        "help": "most input per delivery (default: %(default)s)",
    },
    "--save": {
        "help": "new folder to write the result to as Parquet (default: show its first rows)"
    },
}
_STREAMING_OPTIONS = ("--warehouse", "--every", "--drain")


class CommandContext:
    """A command's parsed arguments, with helpers that resolve them to locations, feeds and the warehouse."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.location("warehouse"))

    @property
    def every_s(self) -> float | None:
        return None if self.args.drain else self.args.every

    def location(self, option: str) -> Location | None:
        path = getattr(self.args, option)
        return Location(self.spark, path) if path else None

    def files(self) -> dict[str, Location]:
        locations = {
            option: self.location(option)
            for option in CONTENT_TYPES
            if self.location(option)
        }
        if not locations:
            raise SystemExit("Give --movies, --series or both")
        return locations

    def input(self, schema: StructType) -> Feed:
        return Feed(self.location("input"), schema)

    def stream(self) -> Feed:
        return self.warehouse.streams.feed(self.args.stream)


COMMANDS: dict[str, tuple[Callable[[CommandContext], object], Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[CommandContext], object]) -> Callable:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("query", "name", "--archive", "--save")
def _query(run: CommandContext) -> DataFrame:
    """Run one end-to-end query over an archive of raw inputs."""
    return all_queries()[run.args.name](run.spark, run.args.archive)


@command(
    "load-catalog",
    "--warehouse",
    "--content-type",
    "--input",
    "--output",
    "--table",
    "--single-file",
    "--single-line",
)
def _load_catalog(run: CommandContext) -> None:
    """Clean a CSV batch of movies or series, upsert it into the catalog and publish its exports."""
    content_type = run.args.content_type
    warehouse = run.warehouse
    table = (
        get_title_table(run.location("table"), content_type)
        if run.args.table
        else warehouse.titles(content_type)
    )
    export_dir = run.location("output") or warehouse.item_export(content_type)
    file_options = {
        "single_file": run.args.single_file,
        "multiline": not run.args.single_line,
    }
    catalog.load_catalog(
        content_type,
        run.location("input"),
        export_dir,
        table,
        warehouse.corpus,
        **file_options,
    )


@command("follow-catalog", *_STREAMING_OPTIONS, "--content-type", "--input")
def _follow_catalog(run: CommandContext) -> StreamingQuery:
    """Continuously update the catalog from incoming Parquet files of raw records."""
    content_type = run.args.content_type
    return maintain_catalog(
        run.warehouse,
        content_type,
        run.input(INPUT_SCHEMAS[f"raw_{content_type}"]),
        run.every_s,
    )


@command("search", "--warehouse", "--input", "--external", "--save")
def _search(run: CommandContext) -> DataFrame:
    """Find the best-matching title for each search in a Parquet table of requests."""
    requests = run.input(schemas.API_REQUESTS).read()
    titles = run.warehouse.catalog()
    if not run.args.external:
        return search.search_tiered(search.get_search_queries(requests), titles)
    external_catalog = Feed(run.location("external"), schemas.EXTERNAL_CATALOG).read()
    return search.search_with_fallback(requests, external_catalog, titles)


@command("load-favorites", "--warehouse", "--movies", "--series")
def _load_favorites(run: CommandContext) -> LoadReport:
    """Load favorites from CSV files into the warehouse."""
    return favorites.load_favorites(run.warehouse, run.files())


@command("change-favorites", "--warehouse", "--input", "--batch", "--save")
def _change_favorites(run: CommandContext) -> DataFrame:
    """Apply a Parquet change log of adds and deletes to the favorites."""
    changes = run.input(schemas.FAVORITE_CHANGES).read()
    return favorites.apply_changes(
        run.warehouse, changes, run.warehouse.catalog(), run.args.batch
    )


@command("follow-favorites", *_STREAMING_OPTIONS, "--input")
def _follow_favorites(run: CommandContext) -> StreamingQuery:
    """Continuously update the favorites from incoming Parquet files of adds and deletes."""
    return maintain_favorites(
        run.warehouse, run.input(schemas.FAVORITE_CHANGES), run.every_s
    )


@command("like", "--warehouse", "--input", "--batch", "--save")
def _like(run: CommandContext) -> DataFrame:
    """Convert the likes in a Parquet table of requests into favorites and events."""
    requests = run.input(schemas.API_REQUESTS).read()
    return favorites.like_items(
        run.warehouse, requests, run.warehouse.catalog(), run.args.batch
    )


@command("publish-visits", "--warehouse", "--input", "--batch")
def _publish_visits(run: CommandContext) -> None:
    """Publish the sign-ups, logins and searches in a Parquet table of requests to the activity stream."""
    activity.publish_visits(
        run.warehouse, run.input(schemas.API_REQUESTS).read(), run.args.batch
    )


@command("backfill-likes", "--warehouse", "--movies", "--series", "--sent-at")
def _backfill_likes(run: CommandContext) -> LoadReport:
    """Backfill historical likes from CSV files into the activity stream."""
    _, report = activity.backfill_likes(
        run.warehouse, run.files(), run.args.sent_at or datetime.now(UTC)
    )
    return report


@command("publish", *_STREAMING_OPTIONS, "--input")
def _publish(run: CommandContext) -> StreamingQuery:
    """Append event envelopes from incoming Parquet files to their streams."""
    return publish_envelopes(
        run.warehouse, run.input(schemas.EVENT_ENVELOPES), run.every_s
    )


@command(
    "consume", "--warehouse", "--stream", "--event-type", "--retention-hours", "--save"
)
def _consume(run: CommandContext) -> DataFrame:
    """Replay a stream from its oldest record."""
    return consume(run.stream(), run.args.event_type, run.args.retention_hours)


@command("deliver", *_STREAMING_OPTIONS, "--stream", "--buffer-mb")
def _deliver(run: CommandContext) -> StreamingQuery:
    """Write a stream to the event lake."""
    feed = run.stream()
    return deliver_to_lake(
        run.warehouse,
        feed,
        run.every_s,
        run.args.buffer_mb,
        f"lake-{feed.location.name}",
    )


@command("refresh-dashboard", "--warehouse", "--content-type", "--save")
def _refresh_dashboard(run: CommandContext) -> DataFrame:
    """Import a dashboard's likes from the lake and return its top ten titles."""
    return activity.refresh_dashboard(run.warehouse, run.args.content_type)


@command("summarize-days", "--warehouse", "--input", "--save")
def _summarize_days(run: CommandContext) -> DataFrame:
    """Build viewer sketches from complete days of stream records, and estimate unique viewers per title."""
    return activity.summarize_days(
        run.warehouse, run.input(schemas.STREAM_RECORDS).read()
    )


@command("follow-charts", *_STREAMING_OPTIONS, "--stream")
def _follow_charts(run: CommandContext) -> StreamingQuery:
    """Continuously update both top-ten charts from a stream."""
    return maintain_charts(run.warehouse, run.stream(), run.every_s)


@command("follow-hours", *_STREAMING_OPTIONS, "--stream")
def _follow_hours(run: CommandContext) -> StreamingQuery:
    """Continuously update the hourly event and user counts from a stream."""
    return maintain_hourly_activity(run.warehouse, run.stream(), run.every_s)


@command("follow-likes", *_STREAMING_OPTIONS, "--stream")
def _follow_likes(run: CommandContext) -> StreamingQuery:
    """Enrich a stream's likes with catalog metadata and store them."""
    return enrich_likes(run.warehouse, run.stream(), run.every_s)


@command("record-interactions", *_STREAMING_OPTIONS, "--input")
def _record_interactions(run: CommandContext) -> StreamingQuery:
    """Add interactions from incoming Parquet files of requests to the recommender's datasets."""
    return record_interactions(
        run.warehouse, run.input(schemas.API_REQUESTS), run.every_s
    )


@command(
    "train",
    "--warehouse",
    "--content-type",
    "--items",
    "--interactions",
    "--method",
    "--single-line",
)
def _train(run: CommandContext) -> None:
    """Import the recommender's datasets and train a new version of a similar-items model."""
    content_type = run.args.content_type
    if run.args.items:
        recommender.import_items(run.warehouse, content_type, run.location("items"))
    else:
        recommender.refresh_items(run.warehouse, content_type)
    if run.args.interactions:
        source = run.location("interactions")
        recommender.import_interactions(
            run.warehouse, content_type, source, multiline=not run.args.single_line
        )
    recommender.train_similar_items(run.warehouse, content_type, run.args.method)


@command("similar", "--warehouse", "--input", "--method", "--save")
def _similar(run: CommandContext) -> DataFrame:
    """Serve the similar-item requests in a Parquet table using the saved models."""
    return serving.get_similar_items(
        run.input(schemas.API_REQUESTS).read(),
        run.warehouse.served_model(run.args.method),
    )


@command("recommend", "--warehouse", "--input", "--method", "--save")
def _recommend(run: CommandContext) -> DataFrame:
    """Build recommendation pages for a Parquet table of requests using the saved models."""
    warehouse = run.warehouse
    requests = run.input(schemas.API_REQUESTS).read()
    user_histories = datasets.histories(read_by_type(warehouse.interactions))
    recommendations = serving.recommend_for_requests(
        requests, user_histories, warehouse.served_model(run.args.method)
    )
    return serving.build_recommendations_page(recommendations, warehouse.catalog())


@command("ingest", "--warehouse")
def _ingest(run: CommandContext) -> None:
    """Export the stored catalog and rebuild the knowledge base from it."""
    catalog.export_corpus(run.warehouse)
    knowledge.ingest(
        run.warehouse,
        knowledge.read_corpus(run.warehouse.corpus),
        get_configured_encoder(run.spark),
    )


@command("sync", "--warehouse", "--save")
def _sync(run: CommandContext) -> DataFrame:
    """Sync the knowledge base with the stored catalog, updating only changed chunks."""
    return knowledge.sync(
        run.warehouse, run.warehouse.catalog(), get_configured_encoder(run.spark)
    )


@command("extract-entities", "--warehouse", "--save")
def _extract_entities(run: CommandContext) -> DataFrame:
    """Extend the knowledge graph with entities that are not listed in the catalog."""
    return knowledge.extend_graph(run.warehouse, get_configured_model(run.spark))


@command("index-meaning", "--warehouse")
def _index_meaning(run: CommandContext) -> None:
    """Train an encoder on the stored chunks, and save it with their embeddings and a vector index."""
    knowledge.index_meaning(run.warehouse)


@command("find-sources", "--warehouse", "--input", "--save")
def _find_sources(run: CommandContext) -> DataFrame:
    """Retrieve source chunks for the chat messages in a Parquet table of requests using the saved semantic index."""
    questions = retrieval.get_chat_questions(run.input(schemas.API_REQUESTS).read())
    return retrieval.map_results_to_requests(
        questions, knowledge.semantic_sources(run.warehouse, questions)
    )


@command("chat", "--warehouse", "--input", "--semantic", "--save")
def _chat(run: CommandContext) -> DataFrame:
    """Answer the chat messages in a Parquet table of requests using the knowledge base."""
    warehouse = run.warehouse
    questions = retrieval.get_chat_questions(run.input(schemas.API_REQUESTS).read())
    knowledge_base = knowledge.stored_knowledge(
        warehouse, get_configured_encoder(run.spark), run.args.semantic
    )
    return chat.chat_answers(
        questions, warehouse.catalog(), knowledge_base, get_configured_model(run.spark)
    )


@command("superseded", "--warehouse")
def _superseded(run: CommandContext) -> None:
    """Print the version directories that are no longer referenced by any current table, export or model."""
    for folder in run.warehouse.superseded():
        print(folder.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelspark", description="Spark jobs for a movie and series service."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the end-to-end queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a loader could not read one of its files."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelspark").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(
        CommandContext(SparkSession.getActiveSession() or create_session(), args)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    return int(
        isinstance(result, LoadReport)
        and any(file.error for file in result.files.values())
    )
