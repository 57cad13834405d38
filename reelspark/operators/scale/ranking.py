"""Top-N selection per group.

Spark applies the rank limit in every map task before the shuffle, so a skewed group shuffles only `n` rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    lit,
    named_struct,
    row_number,
    sort_array,
    xxhash64,
)

from reelspark.functions.numbers import SCORE_SCALE, quantize_score

Order = Sequence[Column | str]


def _ranking_window(keys: Sequence[str], order: Order) -> WindowSpec:
    # Lead with a hash: ids often share a prefix, and Spark's sort is fast only when the first key's first eight bytes differ.
    return Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)


def top_n(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `n` rows per group, ranked from 1. End `order` with a unique column for deterministic results."""
    ranked = rows.withColumn(rank, row_number().over(_ranking_window(keys, order)))
    return ranked.filter(col(rank) <= n)


def top_n_distinct(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank: str = "rank"
) -> DataFrame:
    """Return the first `n` distinct rows per group. Deduplicating after the rank filter saves a shuffle of all rows.

    Deduplication ignores `score`, since duplicates scored by different tasks may differ in the last digits.
    """
    ranked = rows.withColumn(rank, dense_rank().over(_ranking_window(keys, order)))
    return ranked.filter(col(rank) <= n).dropDuplicates(
        [name for name in ranked.columns if name != "score"]
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n(rows, keys, order, 1, rank="_first").drop("_first")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the full row with the highest `sequence_col` in each group (last write wins)."""
    return first_per_key(rows, keys, [desc(sequence_col)])


def by_score(tie_breaker: str) -> Order:
    """Return a sort order of descending `score`, compared at nine decimals, then ascending `tie_breaker`."""
    return [quantize_score(col("score")).desc(), tie_breaker]


def with_rounded_score(ranked: DataFrame) -> DataFrame:
    """Round `score` to the ranking precision, so floating-point noise cannot make it increase with rank."""
    return ranked.withColumn("score", quantize_score(col("score")) / SCORE_SCALE)


def collect_ordered_list(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values into an array ordered by `position`. Use only on groups of bounded size."""
    return sort_array(
        collect_list(named_struct(lit("position"), position, lit("value"), value))
    )["value"]
