"""Serve requests from a trained model. Results are computed once per distinct item or user and reused across requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from reelspark.functions.content import MOVIES, SERIES
from reelspark.functions.text import null_if_missing
from reelspark.operators.recommend.datasets import (
    ITEM_KEY,
    USER_ITEM_KEY,
    USER_KEY,
    count_users_per_item,
)
from reelspark.operators.recommend.totals import unseen_totals
from reelspark.operators.requests import MAX_RESULTS, is_valid
from reelspark.operators.scale.joins import lookup_join, lookup_join_with_flag
from reelspark.operators.scale.ordered import with_row_number
from reelspark.operators.scale.ranking import (
    by_score,
    collect_ordered_list,
    top_n,
    with_rounded_score,
)
from reelspark.sources.scratch import materialize

# Default result counts for requests that omit `num_results`.
DEFAULT_SIMILAR = 10
DEFAULT_RECOMMENDED = 5

_POSITIONS_PER_ROW = 10_000


@dataclass(frozen=True)
class Model:
    """Ranked `neighbors` for each item, plus a `popularity` ranking of all items used as a fallback."""

    neighbors: DataFrame
    popularity: DataFrame


def popularity(interactions: DataFrame) -> DataFrame:
    """Assign each item a `position` within its content type, by descending user count and then ascending id."""
    items = count_users_per_item(interactions).withColumn("fewer_users", -col("users"))
    return with_row_number(
        items, ["content_type"], ["fewer_users", "item_id"], "position"
    ).drop("fewer_users")


def get_similar_items(requests: DataFrame, model: Model) -> DataFrame:
    """Return ranked neighbors for each valid `similar` request, or the most popular other items if there are none."""
    result_limit = coalesce("num_results", lit(DEFAULT_SIMILAR)).alias("wanted")
    valid_requests = requests.filter(is_valid("similar")).select(
        "request_id", *ITEM_KEY, result_limit
    )
    matched = lookup_join(
        valid_requests, model.neighbors, ITEM_KEY, "inner"
    ).withColumn("fallback", lit(False))

    top_items = model.popularity.filter(col("position") <= MAX_RESULTS + 1).groupBy(
        "content_type"
    )
    top_items = top_items.agg(
        collect_ordered_list("item_id", "position").alias("popular")
    )
    fallback = lookup_join(
        valid_requests, model.neighbors.filter("rank = 1"), ITEM_KEY, "left_anti"
    )
    other_items = posexplode(array_remove("popular", col("item_id"))).alias(
        "i", "similar_item_id"
    )
    fallback = fallback.join(broadcast(top_items), "content_type").select(
        "*", other_items
    )
    fallback = fallback.withColumns(
        {"rank": col("i") + 1, "score": lit(0.0), "fallback": lit(True)}
    )

    columns = ["request_id", "rank", "similar_item_id", "score", "fallback", "wanted"]
    return (
        matched.select(columns)
        .union(fallback.select(columns))
        .filter("rank <= wanted")
        .drop("wanted")
    )


def build_similar_responses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Build one response per `similar` request from `get_similar_items` output. An empty list is still a success."""
    item_lists = results.groupBy("request_id").agg(
        collect_ordered_list("similar_item_id", "rank").alias("item_ids"),
        min_by("score", "rank").alias("top_score"),
    )
    similar_requests = requests.filter(col("route") == "similar").select(
        "request_id", is_valid("similar").alias("success")
    )
    item_ids = when(col("success"), coalesce("item_ids", array()))
    return similar_requests.join(item_lists, "request_id", "left").select(
        "request_id",
        "success",
        array_size(item_ids).alias("result_count"),
        item_ids.alias("item_ids"),
        "top_score",
    )


def popular_unseen(
    users: DataFrame, interactions: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Return the `n` most popular items outside each user's history, with a score of 0.

    These are always within the top `n + history size` positions, so only those are fetched, via an equi-join on position.
    """
    histories = lookup_join(interactions, users, USER_KEY, "left_semi")
    depths = users.join(
        histories.groupBy(*USER_KEY).count(), USER_KEY, "left"
    ).withColumn("depth", zeroifnull("count") + n)
    chunk_end = least(col("first") + _POSITIONS_PER_ROW - 1, "depth")
    positions = (
        depths.withColumn(
            "first",
            explode(sequence(lit(1).cast("long"), "depth", lit(_POSITIONS_PER_ROW))),
        )
        .repartition(*USER_KEY, "first")
        .select(*USER_KEY, explode(sequence("first", chunk_end)).alias("position"))
    )
    unseen = lookup_join(
        positions, ranking, ["position", "content_type"], "inner"
    ).join(histories, USER_ITEM_KEY, "left_anti")
    return top_n(unseen, USER_KEY, ["position"], n).select(
        *USER_ITEM_KEY, "rank", lit(0.0).alias("score")
    )


def _recommend_from_neighbors(
    users: DataFrame, interactions: DataFrame, neighbors: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unseen items by score summed over their full history, capped at `wanted` if present."""
    histories = materialize(
        lookup_join(interactions, users, USER_KEY, "left_semi").select(*USER_ITEM_KEY),
        "histories",
    )
    top_items = top_n(
        unseen_totals(histories, neighbors, n), USER_KEY, by_score("item_id"), n
    )
    if "wanted" in users.columns:
        top_items = lookup_join(top_items, users, USER_KEY).filter("rank <= wanted")
    return materialize(
        top_items.select(*USER_ITEM_KEY, "rank", "score"), "recommendations"
    )


def recommend(
    users: DataFrame, interactions: DataFrame, model: Model, n: int
) -> DataFrame:
    """Recommend up to `n` unseen items per distinct user, using popular items (`fallback`) if neighbors yield none."""
    personalized = _recommend_from_neighbors(users, interactions, model.neighbors, n)
    fallback = popular_unseen(
        users.join(personalized.filter("rank = 1"), USER_KEY, "left_anti"),
        interactions,
        model.popularity,
        n,
    )
    return personalized.withColumn("fallback", lit(False)).unionByName(
        fallback.withColumn("fallback", lit(True))
    )


def recommend_with_fallback(
    users: DataFrame, interactions: DataFrame, model: Model, n: int
) -> DataFrame:
    """Recommend `n` unseen items per distinct user, padding the neighbor-based results with popular items."""
    personalized = _recommend_from_neighbors(users, interactions, model.neighbors, n)
    users_to_pad = users.join(
        personalized.groupBy(*USER_KEY).agg(F.max("rank").alias("listed")),
        USER_KEY,
        "left",
    ).fillna({"listed": 0})
    users_to_pad = users_to_pad.filter(col("listed") < n)
    fallback = popular_unseen(
        users_to_pad.select(*USER_KEY),
        interactions.select(*USER_ITEM_KEY).union(personalized.select(*USER_ITEM_KEY)),
        model.popularity,
        n,
    )
    fallback = (
        fallback.join(users_to_pad, USER_KEY)
        .withColumn("rank", col("rank") + col("listed"))
        .filter(col("rank") <= n)
    )
    recommendations = with_rounded_score(
        personalized.unionByName(fallback.drop("listed"))
    )
    return recommendations.select("content_type", "user_id", "rank", "item_id", "score")


def recommend_for_requests(
    requests: DataFrame, interactions: DataFrame, model: Model
) -> DataFrame:
    """Return ranked recommendations for each valid `recommend` request."""
    result_limit = coalesce("num_results", lit(DEFAULT_RECOMMENDED)).alias("wanted")
    valid_requests = requests.filter(is_valid("recommend")).select(
        "request_id", *USER_KEY, result_limit
    )
    users = valid_requests.groupBy(*USER_KEY).agg(F.max("wanted").alias("wanted"))
    recommendations = recommend(
        users,
        materialize(
            lookup_join(interactions, users, USER_KEY, "left_semi"), "histories"
        ),
        model,
        MAX_RESULTS,
    )
    results = lookup_join(valid_requests, recommendations, USER_KEY, "inner").filter(
        "rank <= wanted"
    )
    return results.select(
        "request_id", "rank", "content_type", "item_id", "score", "fallback"
    )


def build_recommendations_page(
    recommendations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Enrich recommendations with catalog details.

    Movies missing from the catalog are dropped; missing series get a placeholder title. Only movies include a poster.
    """
    details = catalog.selectExpr(
        "imdb_id AS item_id",
        "content_type",
        "title",
        "release_year",
        "genre",
        "imdb_rating",
        "poster",
    )
    enriched = lookup_join_with_flag(recommendations, details, ITEM_KEY, "found")
    return enriched.filter(col("found") | (col("content_type") == SERIES)).select(
        "request_id",
        "rank",
        "content_type",
        "item_id",
        "score",
        "found",
        coalesce("title", concat_ws(" ", lit("Series"), "rank")).alias("title"),
        "release_year",
        "genre",
        "imdb_rating",
        when(col("content_type") == MOVIES, null_if_missing(col("poster"))).alias(
            "poster"
        ),
    )
