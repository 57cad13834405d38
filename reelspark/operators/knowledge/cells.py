"""Approximate nearest neighbor search with a two-level inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Distributed k-means clusters the vectors into regions, then each task clusters its region into cells of about eight
vectors. Only the region centroids are sent to tasks, so cell size is independent of the number of vectors, and each
vector is indexed once. A query probes its nearest regions, and only the nearest cells within each of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    explode,
    lit,
    pmod,
    xxhash64,
)

from reelspark.functions.numbers import SCORE_SCALE
from reelspark.operators.knowledge.vectors import (
    DEFAULT_NUM_NEIGHBORS,
    search_deduplicated,
    to_list_array,
    dense_cosines,
    to_unit_vectors,
    prune_duplicate_vectors,
    normalize_rows,
)
from reelspark.operators.scale.joins import lookup_join
from reelspark.operators.scale.ranking import by_score, top_n, with_rounded_score
from reelspark.operators.scale.runs import (
    lengths_to_offsets,
    flatten_lists,
    positions_in_runs,
    ragged_range,
    find_run_offsets,
)
from reelspark.operators.scale.tiles import (
    TiledSearch,
    top_k_per_row,
    iter_row_strips,
    get_tile_side,
    cogroup_shards,
)
from reelspark.schemas import CELL_MEMBERS, CELL_REGIONS
from reelspark.session import task_slots
from reelspark.sources.scratch import materialize
from reelspark.sources.tables import create_empty_df

_CELL_VECTORS = 8
_SAMPLE_PER_REGION = 256
_REGION_ITERATIONS, _CELL_ITERATIONS = 3, 8
_CALIBRATION_QUESTIONS = 256
# Region centroids are sent to every task, so cap them at 128 MB. Beyond that, regions get more partitions and cells.
_MOST_CENTER_VALUES = 1 << 24
_VALUES_PER_PART = 1 << 23
_PROBES_AT_ONCE = 1 << 20
_ASKERS_AT_ONCE = 1 << 14
_PART = ["region", "part"]


@dataclass(frozen=True)
class CellIndex:
    """A two-level IVF index.

    `regions` holds the centroids, the number of regions to probe (`probes`) and the fraction of their cells to scan
    (`share`). `members` holds `(region, part, cell, neighbor_id, embedding)`. A region too large for one task is split
    into several partitions (`part`).
    """

    regions: DataFrame
    members: DataFrame


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(unit_vectors), count), np.int32)
    for strip in iter_row_strips(len(unit_vectors), len(centroids)):
        nearest[strip] = np.argpartition(
            -unit_vectors[strip] @ centroids.T, count - 1, axis=1
        )[:, :count]
    return nearest


def _explode_nearest_regions(centroids: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def find_nearest_regions(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            _find_nearest_centroids(to_unit_vectors(embeddings), centroids, count)
        )

    return explode(find_nearest_regions("embedding"))


def _sample(vectors_df: DataFrame, size: int, seed: int) -> DataFrame:
    return vectors_df.orderBy(xxhash64("neighbor_id", lit(seed))).limit(size)


def _train_region_centroids(
    vectors_df: DataFrame, count: int, regions: int
) -> np.ndarray:
    centroids = to_unit_vectors(
        _sample(vectors_df, regions, seed=0).toArrow()["embedding"]
    )
    training_df = vectors_df.filter(
        pmod(
            xxhash64("neighbor_id"),
            lit(math.ceil(count / regions / _SAMPLE_PER_REGION)),
        )
        == 0
    )
    for _ in range(_REGION_ITERATIONS):
        by_region = training_df.withColumn(
            "region", _explode_nearest_regions(centroids.copy(), 1)
        ).groupBy("region")
        for region, vector_sum in by_region.agg(
            Summarizer.sum(array_to_vector("embedding"))
        ).collect():
            centroids[region] = vector_sum.toArray()
        centroids = normalize_rows(centroids)
    return centroids


def _assign_cells(part: pa.Table) -> pa.Table:
    part = part.sort_by("neighbor_id")
    unit_vectors = to_unit_vectors(part["embedding"])
    centroids = np.random.default_rng(0).choice(
        unit_vectors, math.ceil(len(part) / _CELL_VECTORS), replace=False
    )
    for _ in range(_CELL_ITERATIONS):
        cells = _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, unit_vectors)
        centroids = normalize_rows(sums)
    return part.append_column("cell", pa.array(cells)).select(CELL_MEMBERS.names)


class _IndexPartition:
    """One partition's vectors, sorted by cell. Cell `c` has centroid `centers[c]` and starts at row `bounds[c]`."""

    def __init__(self, members: pa.Table):
        members = members.sort_by([("cell", "ascending"), ("neighbor_id", "ascending")])
        self.ids = members["neighbor_id"].to_numpy()
        self.directions = to_unit_vectors(members["embedding"])
        self.bounds = find_run_offsets(members["cell"].to_numpy())
        self.centers = normalize_rows(
            np.add.reduceat(self.directions, self.bounds[:-1])
        )

    def search(
        self, query_vectors: np.ndarray, share: float, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query row, neighbor id and cosine of each query's top `k` in its nearest `share` of the cells."""
        probes = math.ceil(share * len(self.centers))
        probed_cells = _find_nearest_centroids(
            query_vectors, self.centers, probes
        ).ravel()
        by_cell = np.argsort(probed_cells, kind="stable")
        matches = []
        for first, stop in pairwise(find_run_offsets(probed_cells[by_cell])):
            query_rows, (start, end) = (
                by_cell[first:stop] // probes,
                self.bounds[probed_cells[by_cell[first]] :][:2],
            )
            rows, columns, scores = top_k_per_row(
                query_vectors[query_rows] @ self.directions[start:end].T, k
            )
            matches.append((query_rows[rows], self.ids[start + columns], scores))
        rows, ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((ids, -scores, rows))
        top_k = order[positions_in_runs(rows[order]) < k]
        return rows[top_k], ids[top_k], scores[top_k]


def _route_queries_to_bundles(
    askers: DataFrame, centroids: np.ndarray, probes: int, partitions: pa.Table
) -> DataFrame:
    """Emit each query once per `bundle` containing a probed region, with the partition `numbers` to search there."""
    bundle_by_partition = partitions["bundle"].to_numpy()
    region_offsets = np.searchsorted(
        partitions["region"].to_numpy(), np.arange(len(centroids) + 1)
    )
    step = max(_PROBES_AT_ONCE // probes // centroids.shape[1], 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            regions = np.sort(
                _find_nearest_centroids(
                    to_unit_vectors(queries["embedding"]), centroids, probes
                )
            ).ravel()
            partition_counts = np.diff(region_offsets)[regions]
            rows = np.repeat(np.arange(len(regions)) // probes, partition_counts)
            partition_ids = ragged_range(
                region_offsets[regions], partition_counts
            ).astype(np.int32)
            offsets = find_run_offsets(
                bundle_by_partition[partition_ids] * len(queries) + rows
            ).astype(np.int32)
            routes = [
                pa.array(bundle_by_partition[partition_ids[offsets[:-1]]]),
                pa.ListArray.from_arrays(offsets, partition_ids),
            ]
            yield pa.record_batch(
                queries.take(rows[offsets[:-1]]).columns + routes, schema.names
            )

    schema = askers.selectExpr(
        "*", "0L AS bundle", "CAST(NULL AS array<int>) AS numbers"
    ).schema
    return askers.mapInArrow(route, schema)


def _search_bundle(
    askers: pa.Table, members: pa.Table, share: float, k: int
) -> pa.Table:
    """Return each query's top `k` distinct matches across the partitions it probes in one bundle."""
    members = members.sort_by("number")
    member_partitions = members["number"].to_numpy()
    partitions = {
        member_partitions[first]: _IndexPartition(members[first:stop])
        for first, stop in pairwise(find_run_offsets(member_partitions))
    }
    results = []
    for queries in (
        askers[start : start + _ASKERS_AT_ONCE]
        for start in range(0, len(askers), _ASKERS_AT_ONCE)
    ):
        query_rows, partition_ids = flatten_lists(queries["numbers"])
        query_vectors = to_unit_vectors(queries["embedding"])
        partition_ids = partition_ids.to_numpy()
        matches = []
        for partition_id, partition in partitions.items():
            routed_rows = query_rows[partition_ids == partition_id]
            step = max(
                _PROBES_AT_ONCE // math.ceil(share * len(partition.centers)) // k, 1
            )
            for batch_rows in (
                routed_rows[start : start + step]
                for start in range(0, len(routed_rows), step)
            ):
                rows, ids, scores = partition.search(
                    query_vectors[batch_rows], share, k
                )
                matches.append((batch_rows[rows], ids, scores))
        rows, ids, scores = map(np.concatenate, zip(*matches))
        sort_keys = np.stack(
            [ids, -np.floor(scores * SCORE_SCALE + 0.5).astype(np.int64), rows]
        )
        order = np.lexsort(sort_keys)
        order = order[
            np.append(
                True, (sort_keys[:, order[1:]] != sort_keys[:, order[:-1]]).any(axis=0)
            )
        ]
        top_k = order[positions_in_runs(rows[order]) < k]
        columns = {
            "asker": queries["asker"].take(rows[top_k]),
            "neighbor_id": ids[top_k],
            "score": scores[top_k],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _calibrate_search_params(
    vectors_df: DataFrame,
    members: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the cheapest `(probes, share)` that reaches the target `recall` on a sample of queries."""

    def compute_required_params(
        neighbors: pa.Table, partition_rows: pa.Table
    ) -> pa.Table:
        partition = _IndexPartition(partition_rows)
        query_vectors = to_unit_vectors(neighbors["embedding"])
        query_rows = np.arange(len(neighbors))
        by_id = np.argsort(partition.ids)
        neighbor_rows = by_id[
            np.searchsorted(
                partition.ids, neighbors["neighbor_id"].to_numpy(), sorter=by_id
            )
        ]
        region_scores = query_vectors @ centroids.T
        cell_scores = query_vectors @ partition.centers.T
        true_cell_scores = cell_scores[
            query_rows, np.searchsorted(partition.bounds, neighbor_rows, "right") - 1
        ]
        probes = (
            region_scores
            >= region_scores[query_rows, neighbors["region"].to_numpy(), None]
        ).sum(1)
        return pa.table(
            {
                "probes": probes,
                "share": ((cell_scores >= true_cell_scores[:, None]).sum(1) - 0.99)
                / len(partition.centers),
            }
        )

    queries_df = _sample(vectors_df, _CALIBRATION_QUESTIONS, seed=1).toDF(
        "asker", "embedding"
    )
    matches_df = TiledSearch("asker", ["neighbor_id"], dense_cosines, k + 1).across(
        queries_df, vectors_df
    )
    ground_truth_df = top_n(
        matches_df.filter("asker != neighbor_id"), ["asker"], by_score("neighbor_id"), k
    ).join(queries_df, "asker")
    ground_truth_df = materialize(
        members.select("neighbor_id", *_PART).join(
            broadcast(ground_truth_df), "neighbor_id"
        ),
        "true-neighbors",
    )
    cogroup_inputs = (
        df.withColumn("blocks", lit(1))
        for df in (
            ground_truth_df,
            members.join(broadcast(ground_truth_df), _PART, "left_semi"),
        )
    )
    required_params = cogroup_shards(
        *cogroup_inputs,
        _PART,
        "asker",
        compute_required_params,
        "probes long, share double"
    ).toArrow()
    probes = required_params["probes"].to_numpy()
    shares = required_params["share"].to_numpy()
    min_hits = max(math.ceil(recall * len(required_params)), 1)
    options = (
        (int(count), np.sort(shares[probes <= count])) for count in np.unique(probes)
    )
    return min(
        (
            (count, hit_shares[min_hits - 1])
            for count, hit_shares in options
            if len(hit_shares) >= min_hits
        ),
        key=math.prod,
        default=(1, 1.0),
    )


def build_cell_index(
    stored_df: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS, recall: float = 0.88
) -> CellIndex:
    """Build an index for searches of up to `k` neighbors. Regions are trained on 256 vectors each, cells on all.

    Search parameters are calibrated to the target `recall`, so well-clustered vectors need fewer probes.
    """
    spark = stored_df.sparkSession
    vectors_df = materialize(prune_duplicate_vectors(stored_df, k), "vectors")
    num_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_vectors:
        return CellIndex(
            create_empty_df(spark, CELL_REGIONS), create_empty_df(spark, CELL_MEMBERS)
        )
    num_regions = min(
        math.ceil(math.sqrt(num_vectors / _CELL_VECTORS)), _MOST_CENTER_VALUES // dim
    )
    centroids = _train_region_centroids(vectors_df, num_vectors, num_regions)
    assigned_df = materialize(
        vectors_df.withColumn("region", _explode_nearest_regions(centroids, 1)),
        "regions",
    )
    partition_counts_df = assigned_df.groupBy("region").agg(
        ceil(F.count("*") / get_tile_side(spark, _VALUES_PER_PART // dim)).alias(
            "parts"
        )
    )
    assigned_df = lookup_join(assigned_df, partition_counts_df, ["region"]).withColumn(
        "part", pmod(xxhash64("neighbor_id"), "parts").cast("int")
    )
    members_df = materialize(
        assigned_df.groupBy(*_PART).applyInArrow(_assign_cells, CELL_MEMBERS), "cells"
    )
    probes, share = _calibrate_search_params(
        vectors_df, members_df, centroids, k, recall
    )
    regions = pa.table(
        {"region": np.arange(num_regions), "center": to_list_array(centroids)}
    )
    return CellIndex(
        spark.createDataFrame(regions).withColumns(
            {"probes": lit(probes), "share": lit(float(share))}
        ),
        members_df,
    )


def search_cell_index(
    queries_df: DataFrame, index: CellIndex, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return each query's `k` nearest neighbors within the probed cells, scored by exact cosine similarity.

    Partitions are grouped into task-sized bundles, so a query is shuffled once per bundle instead of once per region.
    """
    regions = index.regions.toArrow().sort_by("region")
    schema = "asker long, neighbor_id long, score double"
    if not regions.num_rows:
        return search_deduplicated(
            queries_df, lambda _: queries_df.sparkSession.createDataFrame([], schema), k
        )
    centroids = to_unit_vectors(regions["center"])
    probes = regions["probes"][0].as_py()
    share = regions["share"][0].as_py()

    spark = queries_df.sparkSession
    tile_side = get_tile_side(spark, _VALUES_PER_PART // centroids.shape[1])
    partitions = (
        index.members.groupBy(*_PART)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in _PART])
    )
    offsets = lengths_to_offsets(partitions["count"].to_numpy())
    bundle_ids = offsets[:-1] // min(
        math.ceil(offsets[-1] / task_slots(spark)), tile_side
    )
    partitions = pa.table(
        [*partitions.select(_PART).columns, np.arange(len(partitions)), bundle_ids],
        [*_PART, "number", "bundle"],
    )
    members_df = index.members.join(broadcast(spark.createDataFrame(partitions)), _PART)

    def search(askers: DataFrame) -> DataFrame:
        routed_df = _route_queries_to_bundles(askers, centroids, probes, partitions)
        block_counts_df = materialize(
            routed_df.groupBy("bundle").agg(
                ceil(F.count("*") / tile_side).alias("blocks")
            ),
            "blocks",
        )
        cogroup_inputs = (
            df.join(broadcast(block_counts_df), "bundle")
            for df in (routed_df, members_df)
        )
        return cogroup_shards(
            *cogroup_inputs,
            ["bundle"],
            "asker",
            partial(_search_bundle, share=share, k=k + 1),
            schema
        )

    return with_rounded_score(search_deduplicated(queries_df, search, k))
