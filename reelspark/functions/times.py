"""UTC timestamp expressions. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_INSTANT = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)Z?\z"


def parse_instant(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.ffffff][Z]` as a UTC timestamp. Return null for other formats and invalid dates."""
    return concat(regexp_extract(text, _ISO_INSTANT, 1), lit("Z")).try_cast(
        "timestamp_ltz"
    )


def period_index(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods of `period_micros` microseconds since the Unix epoch, rounded down."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def hour_start(instant: Column | str) -> Column:
    return timestamp_micros(period_index(instant, HOUR) * HOUR)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def iso_text(instant: Column | str) -> Column:
    """The instant in UTC, written like `2025-03-01T09:30:00.120000`."""

    def format_field(unit: int, modulus: int, width: int) -> Column:
        return lpad(
            pmod(period_index(instant, unit), lit(modulus)).cast("string"), width, "0"
        )

    time_of_day = concat_ws(
        ":",
        format_field(HOUR, 24, 2),
        format_field(MINUTE, 60, 2),
        format_field(SECOND, 60, 2),
    )
    return concat(
        utc_date(instant).cast("string"),
        lit("T"),
        time_of_day,
        lit("."),
        format_field(1, SECOND, 6),
    )
