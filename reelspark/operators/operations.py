"""Operational reports on bulk load results and deployment durations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from reelspark.functions.text import UNKNOWN
from reelspark.functions.times import SECOND
from reelspark.operators.scale.ordered import OrderedGroups, has_skewed_group

# Status log values: the resource type of a stack, and the resource creation statuses.
STACK_TYPE = "Cloud::Stack"
CREATE_STARTED = "CREATE_IN_PROGRESS"
CREATE_COMPLETE = "CREATE_COMPLETE"
CREATE_FAILED = "CREATE_FAILED"


def load_summary(loads: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Count succeeded, failed and total lines per file, per loader and overall.

    `loads` maps each loader to its input lines and a success condition. Files are identified by content type.
    """
    outcomes = reduce(
        DataFrame.union,
        (
            lines.select(
                lit(loader).alias("loader"),
                "content_type",
                success_condition.alias("ok"),
            )
            for loader, (lines, success_condition) in loads.items()
        ),
    )
    counts_by_file = outcomes.groupBy("loader", "content_type").agg(
        count_if("ok").alias("succeeded"),
        count_if(~col("ok")).alias("failed"),
        count("*").alias("total"),
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("succeeded", "failed", "total")
    ]

    def summarize(scope: str, *keys: str) -> DataFrame:
        key_cols = (
            col(name) if name in keys else lit("all").alias(name)
            for name in ("loader", "content_type")
        )
        totals = counts_by_file.groupBy(*keys).agg(*sum_exprs)
        return totals.select(
            lit(scope).alias("scope"), *key_cols, "succeeded", "failed", "total"
        )

    return (
        summarize("file", "loader", "content_type")
        .union(summarize("loader", "loader"))
        .union(summarize("overall"))
    )


def compute_creation_times(status_log: DataFrame) -> DataFrame:
    """Compute each resource's time from first start to first terminal status, ranked slowest first within its stack.

    Rows for the stack itself are excluded, as are resources without a start or a terminal status. If a success and a
    failure have the same timestamp, the failure takes precedence.
    """
    events = status_log.fillna(UNKNOWN, ["resource_id", "resource_type"])
    events = events.filter(
        (col("resource_type") != STACK_TYPE) | (col("resource_id") != col("stack_name"))
    )
    logged_micros = unix_micros("logged_at")

    def first_logged_at(status: str) -> Column:
        return F.min(when(col("resource_status") == status, logged_micros))

    ended_at = least(first_logged_at(CREATE_COMPLETE), first_logged_at(CREATE_FAILED))
    resources = events.groupBy("stack_name", "resource_id").agg(
        F.min(struct((-logged_micros).alias("age"), "resource_type"))[
            "resource_type"
        ].alias("resource_type"),
        (ended_at - first_logged_at(CREATE_STARTED)).alias("micros"),
        (~ended_at.eqNullSafe(first_logged_at(CREATE_FAILED))).alias("succeeded"),
    )
    durations = resources.filter("micros IS NOT NULL").withColumn(
        "slowest_first", -col("micros")
    )
    is_skewed = has_skewed_group(status_log, ["stack_name"])
    stacks = OrderedGroups(["stack_name"], ["slowest_first", "resource_id"], is_skewed)
    return stacks.position(durations, "rank").select(
        "stack_name",
        "resource_id",
        "resource_type",
        (col("micros").cast("decimal(20,0)") / SECOND)
        .cast("decimal(18,2)")
        .alias("duration_s"),
        "succeeded",
        col("rank").cast("int"),
    )
