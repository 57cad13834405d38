"""Strict JSON parsing on top of `from_json`.

Spark's JSON functions stop after the first value, so they accept both `{"a": 1} junk` and concatenated objects. This
module parses the text as the first element of a two-element array. The second element is a sentinel, which appears at
the expected position only if the text is exactly one value.

The parser also rejects very long member names and converts fractional numbers to doubles. Neither is configurable, so
the rare affected names and numbers are escaped as marked strings before parsing and unescaped afterwards.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

from reelspark.functions.binding import let, evaluate_once

# Randomized so that the input cannot close the array early and inject its own sentinel.
_SENTINEL = f"f{uuid4().hex[:16]}"
# Matches text that may be a serialized non-string value. A number that overflows a double becomes a quoted "Infinity".
_MAYBE_NON_STRING = r'\A(?:[-0-9\[{"]|true\z|false\z)'
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NAME_CHARACTERS = 10_000
_LONG_NAME = rf'"(?:[^"\\]|\\.){{{_LONG_NAME_CHARACTERS},}}+"(?=\s*+:)'
_FRACTION_END = r"\d[.eE][-+]?\d++\s*+[,\]}]"
# Only numbers with more than 15 digits or a large exponent can lose precision when converted to a double.
_EXCEEDS_DOUBLE = r"\d(?:[\d.]{15}|[\d.]*+[eE][-+]?\d{3})"
_HIGH_PRECISION_NUMBER = rf"-?(?={_EXCEEDS_DOUBLE})(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*+[,\]}}])"
_ESCAPE_MARKERS = (
    f'"{_SENTINEL}name":|,"{_SENTINEL}value"|"?{_SENTINEL}([-+.0-9eE]++)"?'
)


def _replace_tokens(text: Column, pattern: str, replacement: str) -> Column:
    """Replace whole JSON tokens that match `pattern`, captured as `$2`. Matches inside string literals are ignored."""
    other_tokens = rf'(?:(?!{pattern})(?:{_STRING}|[-+.\w]++|[^-+.\w"]++))*+'
    return regexp_replace(text, rf"\G({other_tokens})({pattern})", f"$1{replacement}")


def _escape_long_names(text: Column) -> Column:
    """Split each member with a long name into two members, the first holding the name and the second the value."""
    return _replace_tokens(text, _LONG_NAME, f'"{_SENTINEL}name":$2,"{_SENTINEL}value"')


def _escape_numbers(text: Column) -> Column:
    return _replace_tokens(text, _HIGH_PRECISION_NUMBER, f'"{_SENTINEL}$2"')


def _escape_tokens(text: Column) -> Column:
    escaped = _escape_numbers(_escape_long_names(text))
    return when(
        (octet_length(text) > _LONG_NAME_CHARACTERS) | text.rlike(_FRACTION_END),
        escaped,
    ).otherwise(text)


def _unescape_tokens(text: Column) -> Column:
    return regexp_replace(text, _ESCAPE_MARKERS, "$1")


def _unescape_member_exprs(struct_col: str, members: Sequence[str]) -> list[str]:
    """Build SQL expressions that unescape a struct column's fields. As SQL strings, they need only one JVM call."""
    fields = {name: f"{struct_col}.`{name}`" for name in members}
    return [
        f"if(contains({field}, '{_SENTINEL}'), regexp_replace({field}, '{_ESCAPE_MARKERS}', '$1'), {field}) AS `{name}`"
        for name, field in fields.items()
    ]


def _parse_with_sentinel(text: Column, element_type: str, sentinel_json: str) -> Column:
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, corrupt string", STRICT_OPTIONS
    )


def _is_valid_pair(parsed: Column) -> Column:
    return parsed["corrupt"].isNull() & (size(parsed[_SENTINEL]) == 2)


def _parse_object_with_sentinel(text: Column, members: Sequence[str]) -> Column:
    fields = "".join(f"`{name}`: string, " for name in members)
    return _parse_with_sentinel(
        _escape_tokens(text),
        f"struct<{fields}{_SENTINEL}: boolean>",
        f'{{"{_SENTINEL}":true}}',
    )


def _extract_parsed_object(parsed: Column) -> Column:
    return when(
        _is_valid_pair(parsed) & get(parsed[_SENTINEL], 1)[_SENTINEL],
        get(parsed[_SENTINEL], 0),
    )


def parse_object(text: Column, members: Sequence[str]) -> Column:
    """Return a struct of the given top-level members, or null unless the text is exactly one strict JSON object.

    Names are case-sensitive, and the last occurrence of a duplicate name is used. Strings are unescaped, and other
    values are returned as JSON text. Numbers keep their value, though `7.50` may be normalized to `7.5`.
    """

    def extract_members(parsed: Column) -> Column:
        obj = _extract_parsed_object(parsed)
        return when(
            obj.isNotNull(),
            struct(*(_unescape_tokens(obj[name]).alias(name) for name in members)),
        )

    return let(_parse_object_with_sentinel(text, members), extract_members)


def with_parsed_object(
    df: DataFrame, text: Column, members: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column equivalent to `parse_object`, parsed once per row in generated code regardless of downstream use."""
    parsed_df = df.select(
        "*", evaluate_once(_parse_object_with_sentinel(text, members)).alias(output_col)
    )
    fields = ", ".join(_unescape_member_exprs(f"`{output_col}`", members))
    extracted_df = parsed_df.withColumn(
        output_col, _extract_parsed_object(col(output_col))
    )
    return extracted_df.withColumn(
        output_col, expr(f"if(`{output_col}` IS NULL, NULL, struct({fields}))")
    )


def select_members(df: DataFrame, text: Column, members: Sequence[str]) -> DataFrame:
    """Select one column per member, parsed as in `parse_object`. Assumes the text is a valid JSON object."""
    schema = ", ".join(f"`{name}` string" for name in members)
    parsed_df = df.select(
        evaluate_once(from_json(_escape_tokens(text), schema, STRICT_OPTIONS)).alias(
            "members"
        )
    )
    return parsed_df.selectExpr(_unescape_member_exprs("members", members))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value of any type; never null."""
    pair = _parse_with_sentinel(_escape_long_names(text), "string", f'"{_SENTINEL}"')
    elements = let(pair, lambda parsed: when(_is_valid_pair(parsed), parsed[_SENTINEL]))
    return get(elements, 1).eqNullSafe(_SENTINEL)


def json_string_or_null(value: Column, text: Column, member: str) -> Column:
    """Return `value`, parsed from `member` of the object `text`, if that member is a JSON string, and null otherwise.

    The text is reparsed to check the type only if the value could be a serialized number, boolean, array or object.
    """
    variant = from_json(
        _escape_long_names(text), f"`{member}` variant", STRICT_OPTIONS
    )[member]
    return when(
        ~value.rlike(_MAYBE_NON_STRING) | (schema_of_variant(variant) == "STRING"),
        value,
    )


def member_names(text: Column) -> Column:
    """Return the names of an object's top-level members in order, including duplicates.

    `json_object_keys` takes no options and returns null when the parser's limits are exceeded. In that case, fall back
    to scanning the tokens and tracking the nesting depth.
    """

    def make_state(depth: Column, names: Column) -> Column:
        return struct(depth.alias("depth"), names.alias("names"))

    def update_state(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        key = when((acc["depth"] == 1) & token.endswith(":"), rtrim(token, lit(":")))
        return make_state(
            acc["depth"] + depth_delta,
            coalesce(concat(acc["names"], lit(","), key), acc["names"]),
        )

    tokens = regexp_extract_all(text, lit(rf"{_STRING}(?:\s*+:)?|[\[\]{{}}]"), 0)
    quoted_names = ltrim(
        aggregate(tokens, make_state(lit(0), lit("")), update_state)["names"], lit(",")
    )
    fallback_names = from_json(
        concat(lit("["), quoted_names, lit("]")), "array<string>", STRICT_OPTIONS
    )
    return coalesce(json_object_keys(text), fallback_names)


def deduplicate_members(text: Column, names: Column) -> Column:
    """Rewrite the object, keeping only the last occurrence of each member. `names` is the result of `member_names`.

    Return null if there are no duplicates, or if the object is too deeply nested or its names too long to reserialize.
    """
    members = map_entries(from_json(_escape_numbers(text), "map<string, variant>"))
    deduped = F.filter(
        members,
        lambda entry, i: ~array_contains(
            F.slice(names, i + 2, size(names)), entry["key"]
        ),
    )
    is_rewritable = (size(array_distinct(names)) < size(names)) & (
        size(members) == size(names)
    )
    return when(is_rewritable, _unescape_tokens(to_json(map_from_entries(deduped))))
