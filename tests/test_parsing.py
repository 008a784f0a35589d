"""Test parsing of raw source text. All malformed input here is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    flatten,
    lit,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, TimestampType

from tests.support import at, to_sorted_tuples
from tillhouse.functions.dates import leading_date, utc_date
from tillhouse.functions.parsing import (
    string_schema,
    filled_fields,
    infer_json_field_types,
    parse_json_records,
    parse_as,
)
from tillhouse.runtime import create_local_dataframe


def check(spark, build_expr, cases):
    """Assert that `build_expr` maps each input string in `cases` to its expected value."""
    df = create_local_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            to_sorted_tuples(df.select("text", build_expr(col("text")).alias("result")))
        )
        == cases
    )


def make_field_a_parser(may_be_array):
    return lambda text: parse_json_records(
        text, lit(may_be_array), string_schema(["a"])
    )["a"]


def test_parses_json_object_or_array_of_objects(spark):
    cases = {
        '{"a": " é "}': [" é "],
        '\r\n [{"a": 1},\n {"b": 2}, {"a": null}]\n': ["1", None, None],
        '{"a": 1, "a": 2, "A": 3}': ["2"],
        '{"a": "]}", "b": {"c": 1, "c": [{}]}}': ["]}"],
        "[]": [],
        "": [],
        " \t\r\n": [],
    }
    check(spark, make_field_a_parser(True), cases)


def test_malformed_or_non_object_json_returns_null(spark):
    malformed = [
        *(
            '{"a": 1',
            '[{"a": 1}, {"a":',
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            '{"a": 1}, {"a": 2}',
        ),
        *(
            '{"a": 1}]',
            '{"a": 1}]}}',
            '{"a": 1}], "b": [{}',
            '[{}], "records": [{}]',
            "[{}]]",
        ),
        *(
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            '{"b": tru, "a": 1}',
            '{"b": "\\q"}',
        ),
        *(
            "[{}, null]",
            "[{}, 3]",
            "[[{}]]",
            '[""]',
            "null",
            "3",
            '"a"',
            "\N{NO-BREAK SPACE}",
        ),
    ]
    check(spark, make_field_a_parser(True), dict.fromkeys(malformed))
    check(
        spark,
        lambda text: infer_json_field_types(text, lit(True)),
        dict.fromkeys(malformed),
    )


def test_jsonl_parsing_rejects_arrays(spark):
    check(
        spark,
        make_field_a_parser(False),
        {'[{"a": 1}]': None, "[]": None, '{"a": 1}\r': ["1"]},
    )


def generate_corrupted_json(count):
    """Yield JSON strings mutated by random deletions, truncations, insertions and replacements."""
    rng = random.Random(0)
    record = '{"a": "x\\"y", "b": [1, -2.5e3, {"c": null}], "d": {"e": true}}'
    fragments = [*'{}[],:" \\\t\r0x', "", "", "null", "{}", "]}}", '"k":', record]
    for _ in range(count):
        text = rng.choice(["{}", "[{}]", record, f"[{record}, {record}]"])
        for _ in range(rng.randint(1, 3)):
            start = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:start]
                + rng.choice(fragments)
                + text[start + rng.choice([0, 1, 9, 999]) :]
            )
        yield text


@pytest.mark.parametrize("may_be_array", [False, True])
@pytest.mark.parametrize(
    "record_type", [string_schema(["a"]), MapType(StringType(), StringType())]
)
def test_corrupted_json_parsing_matches_stdlib_json(spark, may_be_array, record_type):
    def count_records(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None if text.strip() else 0
        records = value if may_be_array and isinstance(value, list) else [value]
        return (
            len(records)
            if all(isinstance(record, dict) for record in records)
            else None
        )

    cases = {text: count_records(text) for text in generate_corrupted_json(20_000)}
    check(
        spark,
        lambda text: size(parse_json_records(text, lit(may_be_array), record_type)),
        cases,
    )


def test_type_inference_distinguishes_quoted_and_unquoted_values(spark):
    def format_field_types(text):
        fields = flatten(
            transform(infer_json_field_types(text, lit(True)), filled_fields)
        )
        pairs = transform(fields, lambda f: concat_ws("=", f.field_name, f.json_type))
        return array_join(sort_array(pairs), " ")

    cases = {
        '{"a": "1", "b": -1.5, "c": "true", "d": false}': "a=string b=number c=string d=boolean",
        '{"a": "{}", "b": {"x": 1, "x": 2}, "c": [], "": ""}': "=string a=string b=object c=array",
        '{"a": 1, "a": "x", "b": 1, "b": null}': "a=string",
        '{"a:" :\n "1:", "b: ": 1, ":\\"": ":\\""}': ':"=string a:=string b: =number',
        '[{"q\\"": "\\\\"}, {"\\u0061": 1}]': 'a=number q"=string',
        '{"long": "' + '\\"x' * 50_000 + '"}': "long=string",
    }
    check(spark, format_field_types, cases)


def test_parse_long_never_rounds(spark):
    valid = {" 7 ": 7, "+7": 7, "-007": -7, "9223372036854775807": 2**63 - 1}
    invalid = ["2.5", "2.0", "1e2", "", " ", "two", "7\n", "9223372036854775808", None]
    check(
        spark, lambda text: parse_as(text, LongType()), valid | dict.fromkeys(invalid)
    )


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {" 1.50 ": 1.5, "-3": -3.0, ".5": 0.5, "1.23456789E7": 12345678.9}
    invalid = ["NaN", "Infinity", "1e999", "$1.50", "1,50", "1.5d", "0x10", "", None]
    check(
        spark, lambda text: parse_as(text, DoubleType()), valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_keeps_microseconds_and_defaults_to_utc(spark):
    valid = {
        "2026-04-01T10:00:00.123456Z": at("2026-04-01T10:00:00.123456"),
        "2026-04-01T10:00:00+09:00": at("2026-04-01T01:00"),
        "2026-04-01T10:00Z": at("2026-04-01T10:00"),
        "2026-04-01 10:00:00": at("2026-04-01T10:00"),
        "2026-04-01": at("2026-04-01"),
    }
    invalid = ["2026", "10:00:00", "now", "2026-02-30T00:00:00Z", "1775037600", ""]
    check(
        spark,
        lambda text: parse_as(text, TimestampType()),
        valid | dict.fromkeys(invalid),
    )


def test_leading_date_ignores_timezone_offset(spark):
    valid = {
        "2024-02-29T23:30:00-05:00": date(2024, 2, 29),
        "2024-02-29x": date(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "0000-00-00",
        "0000-01-01",
        "2025-1-01",
        " 2025-01-01",
        "",
        None,
    ]
    check(spark, leading_date, valid | dict.fromkeys(invalid))


def test_utc_date_handles_midnight_and_pre_epoch_timestamps(spark):
    cases = {
        "2026-03-08T00:00:00Z": date(2026, 3, 8),
        "2026-03-07T23:59:59.999999Z": date(2026, 3, 7),
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
    }
    check(spark, lambda text: utc_date(text.cast("timestamp")), cases)
