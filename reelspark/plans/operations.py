"""Service health queries covering requests, accounts, data loads and deployments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators import favorites, operations, publishing, requests
from reelspark.plans.inputs import Inputs

log = logging.getLogger(__name__)


def request_validation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Validate each request against its route's rules."""
    return requests.validate_requests(Inputs(spark, archive_dir).table("api_requests"))


def account_rejections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return sign-up and login requests with a missing or malformed email."""
    return requests.get_rejected_accounts(
        Inputs(spark, archive_dir).table("api_requests")
    )


def user_normalization(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one account per normalized sign-up or login email, and log rejection counts by reason."""
    rejection_counts = (
        account_rejections(spark, archive_dir).groupBy("reason").count().collect()
    )
    log.info("Sign-ups and logins rejected: %s", dict(rejection_counts))
    return requests.normalize_accounts(Inputs(spark, archive_dir).table("api_requests"))


def load_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count successful and failed rows in the favorites load and the likes backfill."""
    inputs = Inputs(spark, archive_dir)
    return operations.load_summary(
        {
            "favorites": (
                inputs.table("favorite_imports"),
                favorites.has_complete_key(),
            ),
            "likes": (inputs.table("like_imports"), publishing.has_partition_key()),
        }
    )


def resource_creation_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute how long each deployed resource took to create."""
    return operations.compute_creation_times(
        Inputs(spark, archive_dir).table("status_log")
    )
