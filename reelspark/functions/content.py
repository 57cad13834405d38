"""The two content types and their names in requests and events."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

MOVIES = "movies"
SERIES = "series"
CONTENT_TYPES = (MOVIES, SERIES)

# Content type names used by searches and the external catalog, followed by the activity event types.
TITLE_TYPES = {MOVIES: "movie", SERIES: "series"}
LIKE_EVENTS = {MOVIES: "movies_likes", SERIES: "series_likes"}
SEARCH_EVENTS = {MOVIES: "movies_search", SERIES: "series_search"}
SIGNUP_EVENT = "user_signup"
LOGIN_EVENT = "user_login"
# Placeholder user for unauthenticated searches.
ANONYMOUS = "anonymous"


def is_content_type(value: Column) -> Column:
    """Return whether the value is exactly `movies` or `series`; never null."""
    return coalesce(value.isin(*CONTENT_TYPES), lit(False))


def resolve_search_content_type(requested_type: Column) -> Column:
    """Return the content type to search: `movies` for `movie`, and `series` for anything else."""
    return when(requested_type == TITLE_TYPES[MOVIES], MOVIES).otherwise(SERIES)


def lookup_name(content_type: Column, names_by_type: dict[str, str]) -> Column:
    """Return the content type's name in one of the mappings above, or null if there is no match."""
    return when(content_type == MOVIES, names_by_type[MOVIES]).when(
        content_type == SERIES, names_by_type[SERIES]
    )


def lookup_content_type(name: Column, names_by_type: dict[str, str]) -> Column:
    """Return the content type for `name` in one of the mappings above, or null if there is no match."""
    return when(name == names_by_type[MOVIES], MOVIES).when(
        name == names_by_type[SERIES], SERIES
    )
