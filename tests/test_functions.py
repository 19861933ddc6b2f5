"""Tests for the SQL expression builders using synthetic edge-case values."""

from datetime import datetime

from newsloom.functions.columns import literal
from newsloom.functions.json_values import member, parse_object
from newsloom.functions.text import (
    join_sorted_distinct,
    lower_tokens,
    placeholder_if_empty,
    tokens,
)
from newsloom.functions.times import parse_time


def assert_expression_results(spark, expression: str, expected: dict) -> None:
    input_df = spark.createDataFrame(list(zip(expected)), "text string")
    assert dict(input_df.selectExpr("text", expression).collect()) == expected


def test_parse_time_normalizes_to_utc(spark):
    expected = {
        "2021-03-04T05:06:07Z": datetime(2021, 3, 4, 5, 6, 7),
        "2021-03-04 05:06": datetime(2021, 3, 4, 5, 6),
        "2021-03-04": datetime(2021, 3, 4),
        "2020-12-31T23:30:00.25-02:00": datetime(2021, 1, 1, 1, 30, 0, 250_000),
        "2021-01-01T00:30:00+0530": datetime(2020, 12, 31, 19),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "20210304T050607Z": datetime(2021, 3, 4, 5, 6, 7),
        "20210304T050607,25+0100": datetime(2021, 3, 4, 4, 6, 7, 250_000),
        "2021-03-04T05:06:07,5Z": datetime(2021, 3, 4, 5, 6, 7, 500_000),
    }
    assert_expression_results(spark, parse_time("text"), expected)


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "now",
        "2021",
        "T10:00",
        "2021-02-30",
        "2021-03-04T05:06:07+25:00",
    ]
    invalid += ["20210230T050607Z", "20210304T0506078Z", "2021-03-04T05:06:07,Z"]
    assert_expression_results(spark, parse_time("text"), dict.fromkeys(invalid))


def test_tokenizes_before_lowercasing(spark):
    expected = {
        None: [],
        "It's A_b-2 🚀 火星": ["it", "s", "a", "b", "2", "火星"],
        "Cafe\N{COMBINING ACUTE ACCENT}s": ["cafe", "s"],
        "İz ΟΔΟΣ.Α": ["İz".lower(), "οδος", "α"],
    }
    assert_expression_results(spark, lower_tokens("text"), expected)


def test_joined_values_are_deduplicated_and_sorted_by_code_point(spark):
    expected = {"b 𐐀 B Ｚ b": "B, b, Ｚ, 𐐀", "?": "None"}
    assert_expression_results(
        spark, placeholder_if_empty(join_sorted_distinct(tokens("text"))), expected
    )


def test_id_requires_integer_in_single_valid_json_object(spark):
    invalid = [
        '{"id": 7.0}',
        '{"id": "7"}',
        '[{"id": 7}]',
        '{"id": 7} x',
        '{"id": 7}, 1]',
        "{",
    ]
    expected = {' {"id": -7} ': -7, **dict.fromkeys(invalid)}
    assert_expression_results(
        spark, member(parse_object("text"), "id", "bigint"), expected
    )


def test_literal_round_trips_special_characters(spark):
    texts = ["it's", '"', "\\", "${spark.app.name}", "a\nb", "🚀", "'); --"]
    assert (
        spark.range(1).selectExpr(literal(texts, "array<string>")).first()[0] == texts
    )
