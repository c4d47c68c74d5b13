"""Edge-case tests for column expressions. The malformed JSON and email addresses are synthetic."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import struct, to_json

from backshop.functions.json_fields import (
    parse_json_integer,
    parse_json_object,
    json_string,
    parse_json_strings,
)
from backshop.functions.text import escape_html, is_blank, is_email, trim_whitespace
from backshop.functions.times import add_duration, utc_day, utc_hour_start
from backshop.monitoring.series import label
from tests.support import frame, collect_rows


def evaluate_expression(spark, expression, values, ddl="text string"):
    results = collect_rows(
        frame(spark, [(value,) for value in values], ddl).select("*", expression)
    )
    return dict(results)


def test_whitespace_covers_code_points_up_to_space(spark):
    blank_cases = {None: True, "": True, "\x00\t\n ": True, " ": False, " a": False}
    trim_cases = {"\x01 a b\n": "a b", "  ": "", " a": " a", "a\nb": "a\nb", None: None}
    assert evaluate_expression(spark, is_blank("text"), blank_cases) == blank_cases
    assert evaluate_expression(spark, trim_whitespace("text"), trim_cases) == trim_cases


def test_email_requires_one_at_sign_and_no_whitespace(spark):
    cases = {
        "a@b": True,
        "o'ü&@b": True,
        "a@b\n": False,
        "a@@b": False,
        "@b": False,
        "a@": False,
        None: False,
    }
    assert evaluate_expression(spark, is_email("text"), cases) == cases


def test_html_is_escaped_once(spark):
    cases = {'<a href="x">\'&amp;': "&lt;a href=&quot;x&quot;&gt;&#39;&amp;amp;"}
    assert evaluate_expression(spark, escape_html("text"), cases) == cases


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"b": {"c": [1, {}]}}',
        '{"_error": "x"}',
    ]
    invalid = [
        None,
        "",
        "null",
        '""',
        "[{}]",
        "{} x",
        "{},{}",
        "{}]}",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    assert evaluate_expression(
        spark, parse_json_object("text", "a").isNotNull(), valid + invalid
    ) == {text: text in valid for text in valid + invalid}


def test_json_values_are_not_coerced(spark):
    value = parse_json_object("text", "a")["a"]
    typed_json = to_json(
        struct(
            json_string(value).alias("s"),
            parse_json_integer(value).alias("i"),
            parse_json_strings(value).alias("l"),
        )
    )
    cases = {
        '{"a": "7"}': '{"s":"7"}',
        '{"a": 7}': '{"i":7}',
        '{"a": 7.0}': "{}",
        '{"a": ["x", 1, null]}': '{"l":["x"]}',
        '{"a": "[]"}': '{"s":"[]"}',
        '{"A": 7, "a": null}': "{}",
    }
    assert evaluate_expression(spark, typed_json, cases) == cases


def test_label_does_not_match_inside_other_names_or_values(spark):
    cases = {
        'le="1"': "1",
        'a="x, y",le="2"': "2",
        'role="3"': "",
        'a=",le=",b="4"': "",
        "": "",
    }
    assert evaluate_expression(spark, label("le"), cases, "labels string") == cases


def test_time_arithmetic_ignores_session_timezone(tight):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, UTC)
    before_dst = datetime(2025, 3, 9, 1, 5, tzinfo=UTC)
    timestamps_df = frame(tight, [(before_epoch,), (before_dst,)], "ts timestamp")
    day = timedelta(days=1)
    assert collect_rows(
        timestamps_df, utc_day("ts"), utc_hour_start("ts"), add_duration("ts", day)
    ) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            before_epoch + day,
        ),
        (date(2025, 3, 9), datetime(2025, 3, 9, 1, tzinfo=UTC), before_dst + day),
    ]
