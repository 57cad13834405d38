"""Queries for recommender data ingestion, training, serving and evaluation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelspark.functions.content import CONTENT_TYPES, is_content_type
from reelspark.jobs import recommender as jobs
from reelspark.jobs.catalog import upsert_titles
from reelspark.operators.catalog import (
    ITEM_EXPORT_FIELDS,
    clean_titles,
    split_newest_delivery,
)
from reelspark.operators.recommend import approximate, cold_start, evaluation, serving
from reelspark.operators.recommend.datasets import (
    histories,
    diff_items,
    rejected_interactions,
    materialize_histories,
)
from reelspark.plans.inputs import Inputs
from reelspark.session import map_concurrently, run_concurrently
from reelspark.sources.csv_files import export_csv
from reelspark.streaming.interactions import record_interactions
from reelspark.warehouse import Warehouse, read_by_type

_INTERACTION = ["content_type", "user_id", "item_id", "epoch_s"]


def _warehouse_with_interactions(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    files = inputs.csv_by_content_type("interactions")
    map_concurrently(
        inputs.spark,
        lambda content_type: jobs.import_interactions(
            warehouse, content_type, files[content_type]
        ),
        CONTENT_TYPES,
    )
    return warehouse


def _warehouse_with_datasets(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    datasets = [
        (warehouse.interactions, inputs.interactions()),
        (warehouse.items, inputs.items()),
    ]
    write_tasks = (
        partial(
            get_table(content_type).replace,
            df.filter(col("content_type") == content_type),
        )
        for get_table, df in datasets
        for content_type in CONTENT_TYPES
    )
    run_concurrently(inputs.spark, *write_tasks)
    return warehouse


def _train_and_load_model(warehouse: Warehouse, method: str) -> serving.Model:
    map_concurrently(
        warehouse.spark,
        lambda content_type: jobs.train_similar_items(warehouse, content_type, method),
        CONTENT_TYPES,
    )
    return warehouse.served_model(method)


def _get_or_train_exact_model(inputs: Inputs) -> serving.Model:
    warehouse = Warehouse.temporary(inputs.spark)
    interactions = inputs.interactions()
    items = inputs.items()
    train = partial(
        jobs.train_on,
        warehouse,
        method=jobs.EXACT,
        interactions=interactions,
        items=items,
    )
    map_concurrently(inputs.spark, train, CONTENT_TYPES)
    return warehouse.served_model(jobs.EXACT)


def interactions_import(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Import one CSV file per content type and return the resulting interaction datasets."""
    return read_by_type(
        _warehouse_with_interactions(Inputs(spark, archive_dir)).interactions
    ).select(*_INTERACTION)


def interactions_rejected(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return rejected interactions, including unknown content types, with the field that failed validation."""
    inputs = Inputs(spark, archive_dir)
    unknown_type_rows = inputs.table("interactions").filter(
        ~is_content_type(col("content_type"))
    )
    unknown_type_rows = rejected_interactions(
        unknown_type_rows.replace("", None, ["user_id", "item_id", "epoch_s"])
    )
    return read_by_type(
        _warehouse_with_interactions(inputs).rejected_interactions
    ).unionByName(unknown_type_rows)


def item_features_import(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Import the catalog's CSV exports and return the resulting item datasets."""
    raw = Inputs(spark, archive_dir).raw_catalog()
    warehouse = Warehouse.temporary(spark)

    def export_and_import(content_type: str) -> None:
        export_csv(
            clean_titles(raw[content_type], content_type).select(
                *ITEM_EXPORT_FIELDS[content_type]
            ),
            warehouse.item_export(content_type),
        )
        jobs.import_items(warehouse, content_type)

    map_concurrently(spark, export_and_import, CONTENT_TYPES)
    return read_by_type(warehouse.items)


def recommender_catalog_refresh(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Diff the items before and after the latest catalog delivery. Each refresh uses the full stored catalog."""
    raw = Inputs(spark, archive_dir).raw_catalog()
    warehouse = Warehouse.temporary(spark)

    def load_both_deliveries(content_type: str) -> None:
        for delivery in split_newest_delivery(raw[content_type]):
            upsert_titles(warehouse, {content_type: delivery})
            jobs.refresh_items(warehouse, content_type)

    map_concurrently(spark, load_both_deliveries, CONTENT_TYPES)
    return diff_items(
        read_by_type(warehouse.items, version=1), read_by_type(warehouse.items)
    )


def interactions_record(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Record interactions from the request stream and return the added rows."""
    warehouse = Warehouse.temporary(spark)
    record_interactions(
        warehouse, Inputs(spark, archive_dir).feed("api_requests")
    ).awaitTermination()
    return read_by_type(warehouse.interactions).select(
        "request_id",
        "content_type",
        "user_id",
        "item_id",
        "event_type",
        "epoch_s",
        "event_id",
        "session_id",
    )


def item_similarity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each item's top 100 neighbors by shared users and genres from the saved exact model."""
    return _get_or_train_exact_model(Inputs(spark, archive_dir)).neighbors


def item_similarity_approx(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find each item's approximate top ten neighbors at linear cost."""
    inputs = Inputs(spark, archive_dir)
    return approximate.approximate_similarity(
        materialize_histories(inputs.interactions()), inputs.items()
    )


def cold_item_neighbors(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the top ten neighbors by genre for each cold-start item (one that shares no users with other items)."""
    inputs = Inputs(spark, archive_dir)
    return cold_start.cold_item_neighbors(
        histories(inputs.interactions()), inputs.items()
    )


def similar_items_training(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Train and save a new model version, and return ten neighbors for every known item."""
    return _train_and_load_model(
        _warehouse_with_datasets(Inputs(spark, archive_dir)), jobs.COMPLETE
    ).neighbors.drop("shared_users")


def recommender_retrain(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Retrain with the recorded interactions and return each item's top ten neighbors with their previous ranks."""
    inputs = Inputs(spark, archive_dir)
    warehouse = _warehouse_with_datasets(inputs)
    previous_model = _train_and_load_model(warehouse, jobs.EXACT)
    record_interactions(warehouse, inputs.feed("api_requests")).awaitTermination()
    return evaluation.rank_changes(
        previous_model.neighbors, _train_and_load_model(warehouse, jobs.EXACT).neighbors
    )


def similar_items_serving(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ranked results from the saved model for each similar-items request."""
    inputs = Inputs(spark, archive_dir)
    return serving.get_similar_items(
        inputs.requests("similar"), _get_or_train_exact_model(inputs)
    )


def recommendation_responses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate the similar-items results into one response per request."""
    requests = Inputs(spark, archive_dir).requests("similar")
    return serving.build_similar_responses(
        requests, similar_items_serving(spark, archive_dir)
    )


def recommend_for_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recommend unseen titles to each requesting user from the saved neighbors of all items in their history."""
    inputs = Inputs(spark, archive_dir)
    user_histories = histories(inputs.interactions())
    return serving.recommend_for_requests(
        inputs.requests("recommend"), user_histories, _get_or_train_exact_model(inputs)
    )


def recommendations_page(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enrich user recommendations with the catalog details shown on the recommendations page."""
    return serving.build_recommendations_page(
        recommend_for_users(spark, archive_dir), Inputs(spark, archive_dir).catalog()
    )


def recommender_holdout_evaluation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Evaluate the similarity recommender against a popularity baseline, holding out each user's latest item."""
    inputs = Inputs(spark, archive_dir)
    return evaluation.evaluate_similarity(inputs.interactions(), inputs.items())


def user_recommendations_learned(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recommend ten unseen titles per user from a preference model trained with each user's latest item held out."""
    warehouse = Warehouse.temporary(spark)
    interactions = Inputs(spark, archive_dir).interactions()
    training_results = map_concurrently(
        spark,
        lambda content_type: jobs.learn_tastes(warehouse, content_type, interactions),
        CONTENT_TYPES,
    )
    return reduce(
        DataFrame.union,
        (recommendations for recommendations, _ in training_results.values()),
    )
