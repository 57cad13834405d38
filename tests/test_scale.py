"""Check that the scale operators split skewed groups without changing the results."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelspark.operators.scale.components import connected_components
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.ordered import (
    SMALL_GROUP_SETTING,
    OrderedGroups,
    has_skewed_group,
)
from reelspark.operators.scale.ranking import top_n, top_n_distinct
from reelspark.operators.scale.tiles import top_k_per_row
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    settings,
    to_tuples,
)


@pytest.mark.parametrize("split", [False, True])
def test_window_operations_match_python_reference(spark, split):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 9 + [None] * 4 + list("abcxyz")), i, rng.randint(-3, 3))
        for i in range(400)
    ]
    groups = OrderedGroups(["key"], ["time"], split)
    df = create_df(
        spark, "key string, time int, amount int", rng.sample(rows, len(rows))
    )
    df = groups.running_total(df, col("amount"), "total")
    df = groups.position(groups.previous(df, col("amount"), "before"), "position")

    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        amounts = [amount for _, _, amount in group]
        window_values = zip(
            group, accumulate(amounts), [None, *amounts], range(1, len(group) + 1)
        )
        expected += [
            (*row, total, previous, position)
            for row, total, previous, position in window_values
        ]
    assert_rows_equal(df, expected)


def test_group_is_skewed_when_it_exceeds_size_threshold(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS skewed", "id % 500 AS even"
    )
    assert not has_skewed_group(df, ["skewed"])
    with settings(spark, {SMALL_GROUP_SETTING: 100}):
        assert has_skewed_group(df, ["skewed"])
        assert not has_skewed_group(df, ["even"])
        assert not has_skewed_group(df.limit(0), ["skewed"])


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 60_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )
        result_df = (
            lookup_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("text"), F.sum("count"))
        )
        assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("cut", [top_n, top_n_distinct])
def test_rank_limits_apply_before_the_shuffle(spark, cut):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id % 10 AS value")
    limit_nodes = [
        line
        for line in get_executed_plan(cut(df, ["key"], ["value"], 2)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limit_nodes)


@pytest.mark.parametrize(("width", "k"), [(1, 3), (4, 4), (300, 5), (300, 101)])
def test_top_k_per_row_breaks_ties_by_column_index(width, k):
    rng = np.random.default_rng(6)
    scores = rng.integers(-3, 12, (50, width)) / 12 + rng.uniform(
        -1e-13, 1e-13, (50, width)
    )
    scores[rng.random((50, width)) < rng.random((50, 1))] = 0
    rows, columns, _ = top_k_per_row(scores, k)
    for row, values in enumerate(scores):
        expected = brute_force.rank_top_n(dict(enumerate(values)), k)
        assert list(columns[rows == row]) == [column for _, column, _ in expected]


@pytest.mark.parametrize("remainder_edges", [0, 80])
def test_connected_components_of_chain_star_and_self_loop(spark, remainder_edges):
    chain = random.Random(7).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2000),
        (1001, 1000),
    ]
    components = defaultdict(set)
    for node, component_id in to_tuples(
        connected_components(create_df(spark, "a int, b int", edges), remainder_edges)
    ):
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(200)),
        set(range(1000, 1100)),
        {2000},
    ]
