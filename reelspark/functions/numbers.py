"""Parse numbers from dirty text and format them for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, regexp_replace, when

_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"

# Scores are rounded to nine decimal places for ranking, so floating-point summation order cannot reorder ties.
SCORE_SCALE = 1e9


def finite_float(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as `N/A`, `NaN`, `7,5` or `8.1/10`."""
    number = text.try_cast("float")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits. Return null for anything else."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a float with exactly `decimals` decimal places, rounding half up. Nulls are preserved."""
    # Cast to double via string to round the decimal value (8.15), not its binary approximation (8.1499996).
    formatted = format_string(f"%.{decimals}f", number.cast("string").cast("double"))
    return when(number.isNotNull(), regexp_replace(formatted, r"^-(?=[0.]+$)", ""))


def plain_text(number: Column, decimals: int = 4) -> Column:
    """Format a float with at most `decimals` (>= 1) decimal places and no trailing zeros. Nulls are preserved."""
    return regexp_replace(format_fixed_point(number, decimals), r"\.?0+$", "")


def quantize_score(score: Column) -> Column:
    """Scale the score by `SCORE_SCALE` and round it to an integer, for use as a ranking sort key."""
    return floor(score * SCORE_SCALE + 0.5)
