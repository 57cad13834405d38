"""Explicit schemas for raw inputs and stored tables. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOL = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def texts(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, STRING)


# Fields stored for movies and series, and the subset that is numeric.
MOVIE_FIELDS = (
    "imdb_id",
    "item_id",
    "title",
    "release_year",
    "rated",
    "released",
    "runtime",
    "genre",
    "director",
    "writer",
    "actors",
    "plot",
    "languages",
    "country",
    "awards",
    "poster",
    "metascore",
    "imdb_rating",
    "imdb_votes",
    "title_type",
    "dvd",
    "box_office",
    "production",
    "website",
)
SERIES_FIELDS = (
    "imdb_id",
    "item_id",
    "title",
    "release_year",
    "actors",
    "country",
    "director",
    "genre",
    "imdb_rating",
    "imdb_votes",
    "languages",
    "plot",
    "poster",
    "total_seasons",
)
NUMERIC_FIELDS = ("metascore", "imdb_rating", "total_seasons")

TITLE_FIELDS = {"movies": MOVIE_FIELDS, "series": SERIES_FIELDS}
CATALOG_FIELDS = (*MOVIE_FIELDS, "total_seasons")

# Maps the JSON fields that jobs read from activity events to column names.
EVENT_FIELD_MAPPING = {
    "event_type": "event_type",
    "user_id": "user_id",
    "time": "event_time",
    "imdbID": "imdb_id",
    "title": "title",
    "query": "search_text",
}


def _get_field_types(fields: tuple[str, ...]) -> dict[str, DataType]:
    return {name: FLOAT if name in NUMERIC_FIELDS else STRING for name in fields}


# Raw inputs.

RAW_MOVIES = build_schema(
    line_no=LONG,
    delivery=INT,
    **texts(*(name for name in MOVIE_FIELDS if name != "item_id")),
)
RAW_SERIES = build_schema(
    line_no=LONG, delivery=INT, **texts(*SERIES_FIELDS, "error_text")
)
EXTERNAL_CATALOG = build_schema(
    **texts("title", "title_type", "response", "error_text", "imdb_id", "release_year"),
    **texts("genre", "director", "plot", "poster", "imdb_rating"),
)
FAVORITE_IMPORTS = build_schema(
    line_no=LONG, **texts("content_type", "email", "imdb_id", "title")
)
FAVORITE_CHANGES = build_schema(
    seq=LONG,
    requested_at=TIMESTAMP,
    **texts("op", "content_type", "email", "title", "imdb_id"),
)
LIKE_IMPORTS = build_schema(
    line_no=LONG,
    **texts("content_type", "event_type", "user_id", "imdb_id", "event_time", "title"),
)
INTERACTION_LINES = build_schema(
    **texts("user_id", "item_id", "epoch_s", "content_type")
)
API_REQUESTS = build_schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    **texts("route", "content_type", "user_id", "item_id", "title"),
    num_results=INT,
    event_type=STRING,
    auth_ok=BOOL,
    body=STRING,
)
REPLY_FRAGMENTS = build_schema(
    request_id=LONG, fragment_no=INT, chunk_bytes=BINARY, chunk_text=STRING
)
EVENT_ENVELOPES = build_schema(
    envelope_id=LONG,
    received_at=TIMESTAMP,
    **texts("stream_name", "partition_key", "region_name", "event_type", "data_json"),
)
STREAM_RECORDS = build_schema(
    sequence_no=LONG, arrived_at=TIMESTAMP, partition_key=STRING, payload=BINARY
)
STATUS_LOG = build_schema(
    **texts("stack_name", "resource_id", "resource_type", "resource_status"),
    logged_at=TIMESTAMP,
)
DOCUMENTS = build_schema(doc_id=LONG, text=STRING)
EMBEDDINGS = build_schema(vec_id=LONG, embedding=ArrayType(FLOAT))

# Stored tables.

# `versions` counts the input rows seen per title. Only the streaming upsert maintains it; bulk loads leave it null.
TITLES = {
    content_type: build_schema(line_no=LONG, versions=LONG, **_get_field_types(fields))
    for content_type, fields in TITLE_FIELDS.items()
}
CORPUS = build_schema(
    content_type=STRING, line_no=LONG, **_get_field_types(CATALOG_FIELDS)
)
FAVORITES = build_schema(**texts("content_type", "email", "imdb_id", "title"))
FAVORITES_JOURNAL = build_schema(
    seq=LONG,
    **texts("op", "content_type", "email", "title", "imdb_id", "previous_title"),
)
RECEIPTS = build_schema(
    envelope_id=LONG,
    accepted=BOOL,
    **texts("stream_name", "partition_key", "record_type"),
    member_count=INT,
    payload=STRING,
)
CONSUMED_EVENTS = build_schema(
    sequence_no=LONG,
    arrived_at=TIMESTAMP,
    **texts("partition_key", "user_id", "search_text", "record_json"),
)
LIKES = build_schema(**texts("event_type", "user_id", "imdb_id", "event_time", "title"))
ENRICHED_LIKES = build_schema(
    sequence_no=LONG,
    **texts("content_type", "user_id", "imdb_id", "liked_title"),
    in_catalog=BOOL,
    **texts("catalog_title", "genre"),
    imdb_rating=FLOAT,
)
CHARTS = build_schema(content_type=STRING, rank=INT, title=STRING, uniq_users=LONG)
DAILY_VIEWERS = build_schema(
    content_type=STRING, title=STRING, day=DATE, users_sketch=BINARY, like_events=LONG
)
HOURLY_ACTIVITY = build_schema(
    event_type=STRING, hour_start=TIMESTAMP, event_count=LONG, uniq_users=LONG
)
ITEMS = build_schema(item_id=STRING, title=STRING, genres=ArrayType(STRING))
# The last four columns are null for imported interactions and populated for live ones.
INTERACTIONS = build_schema(
    user_id=STRING,
    item_id=STRING,
    epoch_s=LONG,
    request_id=LONG,
    **texts("event_type", "event_id", "session_id"),
)
REJECTED_INTERACTIONS = build_schema(
    **texts("user_id", "item_id", "epoch_s", "failed_field")
)
NEIGHBORS = build_schema(
    content_type=STRING,
    item_id=STRING,
    rank=INT,
    similar_item_id=STRING,
    shared_users=LONG,
    score=DOUBLE,
)
POPULARITY = build_schema(
    content_type=STRING, item_id=STRING, users=LONG, position=LONG
)
CHUNKS = build_schema(
    **texts("chunk_id", "doc_id"),
    chunk_no=INT,
    n_tokens=INT,
    **texts("chunk_text", "metadata"),
    buckets=ArrayType(INT),
    weights=ArrayType(DOUBLE),
    encoder=STRING,
    embedding=ArrayType(FLOAT),
)
ENTITIES = build_schema(**texts("kind", "entity"))
ENTITY_LINKS = build_schema(**texts("chunk_id", "kind", "entity"), mentions=INT)
CHAMPION_LISTS = build_schema(
    bucket=INT, chunk_id=STRING, buckets=ArrayType(INT), weights=ArrayType(DOUBLE)
)
FAILED_CHUNKS = build_schema(**texts("chunk_id", "error"))
POSTINGS = build_schema(
    shard=INT,
    bucket=INT,
    members=ArrayType(INT),
    weights=ArrayType(DOUBLE),
    chunk_ids=ArrayType(STRING),
)
TERM_IDF = build_schema(slot=LONG, rarity=DOUBLE)
TOPICS = build_schema(topic=INT, direction=ArrayType(FLOAT), share=DOUBLE)
EMBEDDED_CHUNKS = build_schema(
    **texts("chunk_id", "chunk_text", "metadata"),
    buckets=ArrayType(INT),
    weights=ArrayType(DOUBLE),
)
CELL_REGIONS = build_schema(
    region=INT, center=ArrayType(DOUBLE), probes=INT, share=DOUBLE
)
CELL_MEMBERS = build_schema(
    region=INT, part=INT, cell=INT, neighbor_id=LONG, embedding=ArrayType(FLOAT)
)
