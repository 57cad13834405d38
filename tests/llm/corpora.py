"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_df, write_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


class TextGenerator:
    """Generates synthetic text from random syllables, with word frequencies that follow Zipf's law."""

    def __init__(self, seed: int, alphabet: str = "bdfgklmnprstaeiou"):
        self.rng = random.Random(seed)
        syllables = ["".join(self.rng.choices(alphabet, k=2)) for _ in range(40)]
        self.vocabulary = [
            "".join(self.rng.choices(syllables, k=1 + min(rank // 20, 2)))
            for rank in range(3000)
        ]
        self.weights = list(accumulate(1 / (rank + 3) for rank in range(3000)))

    def words(self, num_words: int) -> list[str]:
        return self.rng.choices(self.vocabulary, cum_weights=self.weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(
            word + self.rng.choices(["", ",", "."], [17, 1, 2])[0]
            for word in self.words(num_words)
        )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("clash") for name in names})


def documents(spark, rows: Iterable[tuple], *conflicting_columns: str) -> DataFrame:
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3),
        *conflicting_columns,
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables to `corpus_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            corpus_dir / f"{name}.parquet",
            StructType.fromDDL(schema),
            tables.pop(name, []),
        )
    assert not tables
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(statement: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
