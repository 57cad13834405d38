"""Validation and routing of service requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    lit,
    size,
    substring_index,
    when,
)

from reelspark.functions.binding import let, evaluate_once
from reelspark.functions.content import is_content_type, resolve_search_content_type
from reelspark.functions.strict_json import parse_object, json_string_or_null
from reelspark.functions.text import has_text, is_filled, normalized

# Maximum number of recommendations per request.
MAX_RESULTS = 100
ACCOUNT_ROUTES = ("signup", "login")


def is_email(text: Column) -> Column:
    return coalesce(text.contains("@") & text.contains("."), lit(False))


def _is_valid_result_count(count: Column) -> Column:
    return count.isNull() | count.between(1, MAX_RESULTS)


def extract_chat_message(body: Column) -> Column:
    """Extract `message` from a chat request's JSON body. Return null unless it is a non-blank string."""
    value = parse_object(body, ["message"])["message"]
    return let(
        value,
        lambda message: when(
            has_text(message), json_string_or_null(message, body, "message")
        ),
    )


def _is_valid_chat_body(body: Column) -> Column:
    return extract_chat_message(body).isNotNull()


# Validation rules per route, mapping each column to the check it must pass.
ROUTE_RULES = {
    "search": {"content_type": is_filled, "title": has_text},
    "lookup_id": {"content_type": is_content_type, "item_id": is_filled},
    "lookup_title": {"content_type": is_content_type, "title": is_filled},
    "like": {
        "content_type": is_content_type,
        "item_id": is_filled,
        "user_id": is_filled,
    },
    "favorites": {"content_type": is_content_type, "user_id": is_filled},
    "similar": {
        "content_type": is_content_type,
        "item_id": is_filled,
        "num_results": _is_valid_result_count,
    },
    "recommend": {
        "content_type": is_content_type,
        "num_results": _is_valid_result_count,
        "user_id": is_filled,
    },
    "create_event": {
        "content_type": is_content_type,
        "item_id": is_filled,
        "user_id": is_filled,
    },
    "signup": {"user_id": is_email},
    "login": {"user_id": is_email},
    "chat": {"body": _is_valid_chat_body},
}


def is_valid(route: str) -> Column:
    """Return a predicate that is true for requests to `route` that pass its rules. Never evaluates to null."""
    valid = col("route") == route
    for column, check in ROUTE_RULES[route].items():
        valid &= check(col(column))
    return valid


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request with its failing columns in alphabetical order and, if valid, the content type it routes to."""
    route = col("route")
    errors = array(lit("route"))
    for name, rules in ROUTE_RULES.items():
        failing_columns = (
            when(~rules[column](col(column)), column) for column in sorted(rules)
        )
        errors = when(route == name, array(*failing_columns)).otherwise(errors)
    validated = requests.select(
        "request_id",
        "route",
        "content_type",
        evaluate_once(array_compact(errors)).alias("errors"),
    )

    valid = size("errors") == 0
    typed_routes = [
        name for name, rules in ROUTE_RULES.items() if "content_type" in rules
    ]
    destination = when(
        route == "search", resolve_search_content_type(col("content_type"))
    ).otherwise(col("content_type"))
    routed_to = when(valid & route.isin(typed_routes), destination)
    return validated.select(
        "request_id",
        "route",
        valid.alias("valid"),
        "errors",
        routed_to.alias("routed_to"),
    )


def normalize_accounts(requests: DataFrame) -> DataFrame:
    """Aggregate sign-ups and logins into one account per email, ignoring case and surrounding whitespace."""
    accepted = requests.filter(
        col("route").isin(*ACCOUNT_ROUTES) & is_email(col("user_id"))
    )
    accounts = accepted.groupBy(normalized("user_id").alias("email")).agg(
        F.count("*").alias("requests"),
        count_distinct("user_id").alias("spellings"),
        F.min("received_at").alias("first_seen"),
    )
    username = substring_index("email", "@", 1).alias("username")
    return accounts.select("email", username, "requests", "spellings", "first_seen")


def get_rejected_accounts(requests: DataFrame) -> DataFrame:
    """Return the sign-up and login requests rejected because the email is `missing` or `malformed`."""
    rejected = requests.filter(
        col("route").isin(*ACCOUNT_ROUTES) & ~is_email(col("user_id"))
    )
    reason = when(has_text("user_id"), "malformed").otherwise("missing")
    return rejected.select("request_id", "route", "user_id", reason.alias("reason"))
