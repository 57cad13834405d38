"""Running totals, row numbers and lagged values within groups of any size.

A window processes each group in a single task, which is the cheapest plan when there is no skew. Otherwise the rows are
range-partitioned evenly by `(keys, order)`, each partition is scanned independently, and only the last group of a
partition carries a partial aggregate forward to later partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from reelspark.session import get_shuffle_partitions
from reelspark.sources.scratch import materialize

# Groups of up to this many rows are never worth splitting.
SMALL_GROUP_SETTING = "spark.reelspark.smallGroupRows"
_SMALL_GROUP_ROWS = 50_000
_BUCKETS_PER_TASK = 64


def get_skew_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the size above which a group is skewed: the average rows per task or the small-group limit, if larger."""
    return max(
        int(spark.conf.get(SMALL_GROUP_SETTING, str(_SMALL_GROUP_ROWS))),
        total_rows / get_shuffle_partitions(spark),
    )


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group may exceed the skew threshold.

    Rows are counted per hash bucket, which keeps the shuffle small and can only overestimate a group's size.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    bucket_counts = df.groupBy(
        pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    ).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    return max_bucket_rows is not None and max_bucket_rows > get_skew_threshold(
        spark, total_rows
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over rows grouped by `keys` and sorted by `order` (ascending, unique within a group).

    Set `split` to the result of `has_skewed_group`. It affects only the query plan, never the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: bool

    def running_total(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of `amount` within each group, including the current row. `amount` must be non-null."""
        summed = self._scan(
            df,
            amount,
            F.sum,
            F.sum,
            lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )
        return summed.withColumn(output_col, zeroifnull("_before") + amount).drop(
            "_before"
        )

    def position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(df, lit(1), output_col)

    def previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's `value` within each group, or null for the first row. `value` must be non-null."""
        scanned = self._scan(
            df,
            value,
            last,
            lambda column: max_by(column, struct(*self.order)),
            coalesce,
        )
        return scanned.withColumnRenamed("_before", output_col)

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        window_agg: Callable[[Column], Column],
        partition_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add `_before`, an exclusive prefix scan: `window_agg` of `value` over the preceding rows of the group.

        `partition_agg` is the equivalent aggregate over a whole range partition. `combine` merges the result from a
        row's own partition with that of the preceding partitions.
        """

        def preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Window:
            return (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.split:
            return df.withColumn(
                "_before",
                window_agg(value).over(preceding_window(self.keys, self.order)),
            )

        # Range boundaries are sampled, so materialize the partitions before relying on their ids.
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        partitioned = materialize(
            partitioned.withColumn("_range", spark_partition_id()), "ranges"
        )
        partitioned = partitioned.withColumn("_group", struct(*self.keys))

        # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
        boundary_groups = partitioned.groupBy("_range").agg(
            array_distinct(array(F.min("_group"), F.max("_group"))).alias("ends")
        )
        boundary_groups = boundary_groups.select(
            "_range", explode("ends").alias("_group")
        )
        carryover = (
            partitioned.join(
                broadcast(boundary_groups), ["_range", "_group"], "left_semi"
            )
            .groupBy("_range", "_group")
            .agg(partition_agg(value).alias("_carried"))
            .withColumn(
                "_carried",
                window_agg(col("_carried")).over(
                    preceding_window(["_group"], ["_range"])
                ),
            )
        )
        local_prefix = window_agg(value).over(
            preceding_window([*self.keys, "_range"], self.order)
        )
        return (
            partitioned.join(broadcast(carryover), ["_range", "_group"], "left")
            .withColumn("_before", combine(local_prefix, col("_carried")))
            .drop("_range", "_group", "_carried")
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, splitting any skewed groups across tasks."""
    return OrderedGroups(keys, order, has_skewed_group(df, keys)).position(
        df, output_col
    )
