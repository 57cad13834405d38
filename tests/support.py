"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.operators.knowledge import retrieval
from reelspark.sources.archive import INPUT_SCHEMAS
from reelspark.sources.feeds import Feed
from reelspark.sources.location import Location

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet(
    path: Path | str, schema: StructType, rows: Iterable[dict | tuple]
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_archive(archive_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a Parquet archive with the given rows and return its path. Unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(archive_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables
    return str(archive_dir)


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (is_null, type(value).__name__, value) for is_null, value in non_floats
        ], repr(row)

    actual, expected = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, archive_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{archive_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: pa.Table, statement: str, archive_dir: Path | str
) -> None:
    expected = run_sql(statement, archive_dir)
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL equivalent to the query, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


@contextmanager
def settings(spark, values: dict[str, object]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_stream_with_crashes(
    start_job: Callable, feed: Feed, checkpoint: Location, batches: Iterable[list]
) -> None:
    """Run a streaming job on each batch, then replay it to simulate a crash just before the checkpoint commit."""
    for batch_id, rows in enumerate(batches):
        write_parquet(
            f"{feed.location.path}/delivery-{batch_id}.parquet", feed.schema, rows
        )
        start_job().awaitTermination()
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            Path(checkpoint.path, "commits", name).unlink()
        start_job().awaitTermination()


def collect_ranked_lists(result, noise: float = 0) -> dict[object, list[tuple]]:
    """Group `(key, rank, item, score)` rows into an `(item, score)` list per key, validating each ranking."""
    rankings = defaultdict(list)
    for key, rank, item, score in sorted(to_tuples(result)):
        ranked = rankings[key]
        assert rank == len(ranked) + 1 and math.isfinite(score)
        assert all(
            item != prev_item and score <= prev_score + noise
            for prev_item, prev_score in ranked
        )
        ranked.append((item, score))
    return dict(rankings)


def make_chat_questions(spark, messages: Iterable[str]) -> DataFrame:
    """Build a DataFrame of chat questions from the messages, with request IDs starting at 0."""
    rows = [
        {"request_id": i, "route": "chat", "body": json.dumps({"message": text})}
        for i, text in enumerate(messages)
    ]
    return retrieval.get_chat_questions(
        create_df(spark, INPUT_SCHEMAS["api_requests"], rows)
    )
