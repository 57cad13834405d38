"""Text cleaning, normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    try_validate_utf8,
    url_decode,
    when,
)

# The characters with Unicode's White_Space property. By default, Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The catalog provider's missing-value marker, and the placeholder that pages display for a missing value.
NOT_AVAILABLE = "N/A"
UNKNOWN = "Unknown"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase the text for comparing titles, queries and emails."""
    return lower(strip(text))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty; never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; never null."""
    return is_filled(strip(text))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def or_else(text: Column | str, default: Column) -> Column:
    """Replace null or empty text with `default`."""
    return coalesce(nullif(text, lit("")), default)


def null_if_missing(text: Column) -> Column:
    """Replace empty text and the provider's missing-value marker with null."""
    return when(~text.isin("", NOT_AVAILABLE), text)


def comma_list(text: Column | str) -> Column:
    """Split on commas into sorted, distinct, trimmed items, dropping blanks and `N/A`. Null yields an empty array."""
    items = transform(split(or_empty(text), ","), strip)
    return sort_array(array_except(items, array(lit(""), lit(NOT_AVAILABLE))))


def tokens(text: Column | str) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def terms(text: Column | str) -> Column:
    """Tokenize the text into lowercase terms made of letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def percent_decoded(text: Column | str) -> Column:
    """Percent-decode a URL path segment once. `+` and stray `%` are preserved, and invalid bytes become U+FFFD."""
    # Spark uses HTML form decoding, where `+` is a space and a stray `%` is an error, so escape both first.
    escaped = replace(
        regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    # The JVM emits one U+FFFD for a whole encoded surrogate, whereas Unicode recommends one per byte.
    return url_decode(regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF"))
