"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. In each pass every node merges
into its neighbor with the lowest pseudo-random priority. The graph shrinks by a constant factor regardless of topology,
so long chains take a logarithmic number of passes, and a high-degree node costs only an aggregate and a many-to-one join.
"""

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from reelspark.operators.scale.joins import lookup_join
from reelspark.sources.scratch import materialize

_MAX_UNION_FIND_EDGES = 50_000


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest priority among itself and its neighbors."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("priority"),
                col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in `column` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(column, "_next"), [column])
    return joined.withColumn(column, coalesce("_next", column)).select(*df.columns)


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on the small set of edges remaining after contraction."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"], batch["b"]):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
    yield pd.DataFrame(
        [(node, find_root(node)) for node in parent], columns=["node", "leader"]
    )


def connected_components(
    edges: DataFrame, max_union_find_edges: int = _MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return `(node, leader)` for every node in the edges `(a, b)`. Nodes share a leader if and only if they are connected.

    The final passes would each run full jobs for very few edges, so once at most `max_union_find_edges` remain, a
    single task finishes them with union-find.
    """
    leaders_by_pass = []
    for seed in count():
        leaders = materialize(_elect_leaders(edges, seed), "leaders")
        leaders_by_pass.append(leaders)
        contracted = _replace_with_leader(
            _replace_with_leader(edges, "a", leaders), "b", leaders
        ).where("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "edges",
        )
        if edges.count() <= max_union_find_edges:
            break
    labels = edges.repartition(1).mapInPandas(_union_find, leaders_by_pass[0].schema)
    for leaders in reversed(leaders_by_pass):
        labels = _replace_with_leader(leaders, "leader", labels)
    return labels
