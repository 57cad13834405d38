"""Lookup joins and join prefilters for large tables with potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from reelspark.operators.scale.ranking import collect_ordered_list

_KEYS_PER_FILTER_WORD = 2
_MAX_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup_df` that has a bounded number of rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only when both sides come directly from
    their own shuffle and nothing downstream depends on the join's partitioning. An adjacent aggregation on the same keys
    prevents this. Adding a hash of the keys to the join key gives the join its own partitioning, so the split always
    applies. No broadcast hint is used: Spark broadcasts `lookup_df` automatically if it is small enough.
    """
    key_hash = xxhash64(*keys, lit(",".join(lookup_df.columns)))
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def bloom_might_contain(
    key_hash: Column, hashes: DataFrame, expected_keys: int
) -> Column:
    """Test `key_hash` against a Bloom filter built from the single column of `hashes`.

    Filtering before a join avoids shuffling most unmatched rows. There are no false negatives, and the false positive
    rate is about 1 in 30. The bitmap is sent to every task and capped at 16 MB, so the rate rises beyond four million keys.
    """
    num_words = min(expected_keys // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        return pmod(shiftright(value, 6), lit(num_words)).cast("int"), value.bitwiseAND(
            63
        ).cast("int")

    word, bit = locate_bit(col(hashes.columns[0]))
    masks = hashes.select(
        word.alias("word"),
        call_function("shiftleft", lit(1).cast("long"), bit).alias("bits"),
    )
    masks = masks.union(
        hashes.sparkSession.range(0, num_words, 1, 1).select("id", lit(0))
    )
    bitmap = (
        masks.groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .agg(collect_ordered_list("bits", "word"))
    )
    word, bit = locate_bit(key_hash)
    return getbit(get(bitmap.scalar(), word), bit) == 1


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in the materialized `keys_df`, plus a few false positives, without shuffling `df`."""
    key_hash = xxhash64(*keys)
    return df.filter(
        bloom_might_contain(
            key_hash, keys_df.select(key_hash.alias("hash")), keys_df.count()
        )
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact semi-join against the materialized `keys_df`, dropping most unmatched rows before the shuffle."""
    return lookup_join(
        bloom_prefilter(df, keys_df, keys), keys_df.select(*keys), keys, "left_semi"
    )


def push_down_key_filter(
    table: DataFrame, batch: DataFrame, key: str, max_keys: int = 1_000
) -> DataFrame:
    """Push a filter on the keys of `batch` into the scan of `table`. Above `max_keys` keys, return `table` unfiltered."""
    keys = [row[0] for row in batch.select(key).distinct().take(max_keys + 1)]
    return table.filter(col(key).isin(keys)) if len(keys) <= max_keys else table


def lookup_join_with_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Run a left `lookup_join` and add a boolean `flag_col` indicating whether each row matched."""
    return lookup_join(df, lookup_df.withColumn(flag_col, lit(True)), keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )
