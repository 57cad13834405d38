"""Tests for column expressions. All malformed inputs are synthetic."""

import random
from datetime import UTC, date, datetime
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, lit

from reelspark.functions import numbers, strict_json, term_vectors, text, times
from tests import brute_force
from tests.support import create_df, to_tuples


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_df(spark, f"position int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in sorted(
                to_tuples(df.select("position", expression(col("value"))))
            )
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, apply(expression, cases, data_type))) == cases

    return assert_cases


def test_normalization_trims_unicode_whitespace_and_keeps_inner_spaces(check):
    check(
        text.normalized,
        {
            "\t\xa0Thé  END\u3000\n": "thé  end",
            "\u200bX": "\u200bx",
            "  ": "",
            None: None,
        },
    )


def test_comma_lists_are_trimmed_deduplicated_and_sorted(check):
    cases = {
        "Drama,\xa0drama , Drama,,N/A": ["Drama", "drama"],
        "": [],
        None: [],
        "n/a": ["n/a"],
    }
    check(text.comma_list, cases)


def test_percent_decoding_matches_standard_library(apply):
    parts = [
        "%",
        "%2",
        "%20",
        "%25",
        "%2B",
        "+",
        "a",
        "é",
        "🌙",
        "%C3",
        "%A9",
        "%e2",
        "%82",
        "%AC",
        "%ED",
        "%A0",
        "%80",
    ]
    parts += ["%F0", "%9F", "%F4", "%90", "%FF", "%C0", "%E0", "%zz", "%-1", "%00"]
    rng = random.Random(1)
    values = [
        "The%20Lord%20of%20the%20Rings",
        *("".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(5000)),
    ]
    assert apply(text.percent_decoded, values) == [unquote(value) for value in values]


def test_float_parsing_accepts_only_finite_decimals(check):
    invalid_values = [
        "N/A",
        "NaN",
        "Infinity",
        "-inf",
        "7,5",
        "8.1/10",
        "",
        "1e39",
        "0x1p3",
        "7f",
        "7d",
        "7\n",
        ".",
        "٣",
        None,
    ]
    check(
        numbers.finite_float,
        {
            " 7 ": 7.0,
            "1e1": 10.0,
            "-.5": -0.5,
            "+3.": 3.0,
            **dict.fromkeys(invalid_values),
        },
    )


def test_integer_parsing_accepts_only_64_bit_integers(check):
    invalid_values = [
        "1.0",
        "1e3",
        "",
        "9223372036854775808",
        "2025-03-01",
        "1\n",
        "١",
        None,
    ]
    check(
        numbers.whole_number,
        {
            " +5 ": 5,
            "0": 0,
            "-9223372036854775808": -(2**63),
            **dict.fromkeys(invalid_values),
        },
    )


def test_numbers_are_formatted_without_floating_point_artifacts(check):
    cases = {
        8.1: "8.1",
        0.5: "0.5",
        3.0: "3",
        10.0: "10",
        0.00005: "0.0001",
        -0.00001: "0",
        1e20: "1" + "0" * 20,
    }
    check(numbers.plain_text, {**cases, 0.0: "0", None: None}, "float")
    check(
        lambda value: numbers.format_fixed_point(value, 1),
        {8.15: "8.2", 7.0: "7.0", -0.25: "-0.3", -0.01: "0.0"},
        "float",
    )


def test_only_valid_iso_timestamps_are_parsed(check):
    invalid_values = [
        "2025-02-30T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T23:59:60",
        "2025-03-01 09:30:00",
        "",
        None,
    ]
    invalid_values += [
        "2025-03-01T09:30:00+01:00",
        "2025-03-01T09:30:00.1234567",
        "0000-01-01T00:00:00",
        "2025-03-01T09:30:00\n",
    ]
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-01T09:30:00.12Z": datetime(2025, 3, 1, 9, 30, 0, 120000, tzinfo=UTC),
    }
    check(times.parse_instant, {**cases, **dict.fromkeys(invalid_values)})


def test_timestamps_are_truncated_and_formatted_in_utc(apply):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 120000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 7, tzinfo=UTC),
    ]
    assert apply(times.iso_text, timestamps, "timestamp") == [
        "2025-03-09T02:30:05.120000",
        "1969-12-31T23:59:59.000007",
    ]
    assert apply(times.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    hours = [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]
    assert apply(times.hour_start, timestamps, "timestamp") == hours


def _generate_corrupted_json(count: int) -> list[str]:
    valid_docs = [
        '{"a":"x\\n\\u00e9","b":[1,-2.5e3,{"c":null}],"t":"y"}',
        '{ "t" : true , "a" : { } }',
        "[1]",
        '"s"',
        "{}",
    ]
    valid_docs.append('{"a":0.12345678901234567,"t":[-1e400,"2e400,"]}')
    fragments = [
        *"{}[],:\"'\\ \n\t0.-+ex\x00\x01\x0c\xa0\ufeff/#",
        "null",
        "NaN",
        "Infinity",
        '"a":1',
        "{}",
        "]}",
        "/**/",
        "",
    ]
    rng = random.Random(2)
    corrupted_docs = []
    for _ in range(count):
        value = rng.choice(valid_docs)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(value))
            value = (
                value[:offset]
                + rng.choice(fragments)
                + value[offset + rng.randint(0, 2) :]
            )
        corrupted_docs.append(value)
    return corrupted_docs


def test_strict_json_matches_standard_library(apply):
    values = [
        "",
        " ",
        "null",
        "{}{}",
        "{},{}",
        '{}],"x":[{}',
        "{},{}]} junk",
        '{"a":1,}',
        '{"a":01}',
        *_generate_corrupted_json(20000),
    ]

    def classify_json(value: str) -> tuple[bool, bool]:
        try:
            return True, isinstance(brute_force.parse_strict_json(value), dict)
        except ValueError:
            return False, False

    is_json = apply(strict_json.is_json, values)
    is_object = apply(
        lambda value: strict_json.parse_object(value, ["a", "t"]).isNotNull(), values
    )
    assert [
        value
        for value, *actual in zip(values, is_json, is_object)
        if tuple(actual) != classify_json(value)
    ] == []


def test_json_fields_are_parsed_as_strings(check):
    cases = {
        '{"a":"\\u00e9\\n"}': "é\n",
        '{"a":80417}': "80417",
        '{"a":{"b":[true]}}': '{"b":[true]}',
        '{"a":"first","a":"last"}': "last",
        '{"a":"first","a":null}': None,
        '{"A":"other case","b":{"a":"nested"}}': None,
        '{"\\u0061":""}': "",
    }
    check(lambda value: strict_json.parse_object(value, ["a"])["a"], cases)


def test_json_numbers_beyond_double_range_or_precision_are_preserved(check):
    values = [
        "1e400",
        "-1E-400",
        "12345678901234567890.5",
        "0.10000000000000000001",
        "9" * 1100,
    ]
    values += ['[1e400,"1e400,",{"b\\"":9007199254740993e0}]']
    cases = {f'{{"z":"\\\\", "a": {value} ,"b":2e999}}': value for value in values}
    cases |= {'{"a":"1e400}"}': "1e400}", '{"a":01e400}': None, '{"a":1,1e400:2}': None}
    check(lambda value: strict_json.parse_object(value, ["a"])["a"], cases)


def test_json_field_names_have_no_length_limit(check):
    name = 'n\\"' * 30_000
    nested = f'{{"{name}":[1e400],"b":"{name}"}}'
    cases = {
        f'{{"{name}" : 1,"a":"7"}}': "7",
        f'{{"a":{nested}}}': nested,
        f'{{"a":"7","b":"{name}":1}}': None,
    }
    check(lambda value: strict_json.parse_object(value, ["a"])["a"], cases)
    check(strict_json.is_json, {f"[{nested}]": True, f'["{name}":1]': False})
    check(
        lambda value: strict_json.json_string_or_null(lit("7"), value, "a"),
        {f'{{"{name}":1,"a":"7"}}': "7"},
    )


def test_json_strings_are_distinguished_from_other_types_with_same_text(check):
    def extract_string_field(value):
        return strict_json.json_string_or_null(
            strict_json.parse_object(value, ["a"])["a"], value, "a"
        )

    for literal in ("7", "-1.5", "true", "[]", "{}", "null"):
        cases = {
            f'{{"a":"{literal}"}}': literal,
            f'{{"a":{literal}}}': None,
            f'{{"a":1,"a":"{literal}"}}': literal,
        }
        check(extract_string_field, {**cases, '{"a":1e999}': None})


def test_term_vectors_count_hashed_terms(apply):
    values = [
        "Thé END, the end... thé_end 42",
        "???",
        "",
        " ".join(f"w{i % 900}" for i in range(3000)),
    ]

    def build_dense_vector(value):
        vector = term_vectors.term_vector(value)
        return term_vectors.to_dense(vector["buckets"], vector["weights"])

    for value, sparse in zip(values, apply(term_vectors.term_vector, values)):
        assert dict(zip(sparse["buckets"], sparse["weights"])) == pytest.approx(
            brute_force.build_term_vector(value)
        )
    for value, dense in zip(values, apply(build_dense_vector, values[:3])):
        expected = brute_force.build_term_vector(value)
        assert dense == pytest.approx(
            [expected.get(bucket, 0) for bucket in range(1536)]
        )
