"""Test the raw text parsers against plain Python references. The malformed inputs are synthetic."""

import json
import math
import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.samples import utc_datetime, table
from tests.support import sorted_tuples
from wardgate.functions import parsing
from wardgate.functions.json_text import parse_json_object
from wardgate.functions.sql import literal, quoted
from wardgate.functions.times import format_iso_timestamp

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PADDING = st.text(" \t\n\xa0\u3000\x00", max_size=2)
NUMBER_LIKE = st.tuples(
    PADDING, st.text("0123456789.+-eEdx,", max_size=6), PADDING
).map("".join)
TIME_LIKE = st.tuples(
    PADDING,
    st.sampled_from(
        [
            "2024-02-29",
            "2025-02-29",
            "1969-12-31",
            "2025-3-01",
            "0000-01-01",
            "2025",
            "1500-06-01",
        ]
    ),
    st.sampled_from(
        ["", "T08:05:09", " 23:59:59", "T24:00:00", "T08:05", "t08:05:09", "T08:05:60"]
    ),
    st.sampled_from(["", "", ".25", ".000001", ".1234567", "."]),
    st.sampled_from(
        ["", "Z", "+00:00", "+05:30", "-18:00", "+18:01", "+05:60", "+0530", " UTC"]
    ),
    PADDING,
).map("".join)


def evaluate(spark, build_expr, texts):
    df = table(spark, enumerate(texts), "place int, given string").repartition(1)
    return [
        value
        for _, value in sorted_tuples(
            df.selectExpr("place", f"{build_expr('given')} AS value")
        )
    ]


def reference_parse_number(text):
    text = text.strip(WHITE_SPACE)
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def reference_parse_timestamp(text):
    text = text.strip(WHITE_SPACE)
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


@given(st.lists(NUMBER_LIKE, min_size=150, max_size=150))
@example(
    [
        "047",
        "-2.5",
        ".5",
        "5.",
        "6e1",
        "3d",
        "1f",
        "4,7",
        "Infinity",
        "NaN",
        "1e999",
        "0x1p3",
        "５",
        "1 2",
        "1_0",
    ]
)
def test_as_number_accepts_only_finite_decimals(spark, texts):
    assert evaluate(spark, parsing.as_number, texts) == [
        reference_parse_number(text) for text in texts
    ]


@given(st.lists(TIME_LIKE, min_size=150, max_size=150))
@example(
    [
        "2025-03-01",
        "2025-03-01T08:05:09+00:00\n",
        "2025-03-01+00:00",
        "2025/99/99 25:61:61",
        "now",
        "epoch",
    ]
)
def test_as_time_accepts_only_valid_iso_timestamps(spark, texts):
    assert evaluate(spark, parsing.as_time, texts) == [
        reference_parse_timestamp(text) for text in texts
    ]


@given(
    st.lists(
        st.text(WHITE_SPACE + "a~é\x1f\u200b📞", max_size=5), min_size=100, max_size=100
    )
)
def test_trimming_removes_unicode_whitespace(spark, texts):
    assert evaluate(spark, parsing.trimmed, texts) == [
        text.strip(WHITE_SPACE) for text in texts
    ]


def test_as_int_accepts_only_safe_integers(spark):
    texts = [
        "54.0",
        "6e1",
        " -3 ",
        "54.5",
        "9007199254740991",
        "9007199254740992",
        "1e300",
        None,
    ]
    assert evaluate(spark, parsing.as_int, texts) == [
        54,
        60,
        -3,
        None,
        2**53 - 1,
        None,
        None,
        None,
    ]


def test_as_bool_accepts_only_known_tokens(spark):
    texts = ["Yes", "\tT\xa0", "1", "n", "FALSE", "maybe", "2", "", None]
    assert evaluate(spark, parsing.as_bool, texts) == [
        True,
        True,
        True,
        False,
        False,
        None,
        None,
        None,
        None,
    ]


def test_null_tokens_require_exact_match(spark):
    texts = ["NA", "", "#N/A N/A", "Na", " NA", "none"]
    assert evaluate(spark, parsing.as_read, texts) == [
        None,
        None,
        None,
        "Na",
        " NA",
        "none",
    ]


def test_iso_format_omits_zero_fractional_seconds(spark):
    texts = [
        "2025-03-01T08:05:09.25",
        "2025-03-01T08:05:09",
        "1969-12-31T23:59:59.000001",
    ]
    actual = evaluate(
        spark, lambda expr: format_iso_timestamp(parsing.as_time(expr)), texts
    )
    assert actual == [utc_datetime(text).isoformat() for text in texts]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${env:HOME}", "line\nbreak", "`tick`", "\\u0041"]
)
def test_sql_literal_escapes_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_column_names_with_special_characters_can_be_quoted(spark):
    assert spark.range(1).toDF("a `b`.c").selectExpr(quoted("a `b`.c")).first()[0] == 0


def test_json_parser_requires_exactly_one_complete_object(spark):
    valid = json.dumps({"a": "x}", "b": {"c": [1, 2]}, "d": "y"})
    truncated = [valid[:length] for length in range(len(valid))]
    invalid = [
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        "null",
        "{'a': 'x'}",
        None,
    ]
    actual = evaluate(
        spark,
        lambda expr: parse_json_object(expr, "a string"),
        [f" {valid}\r", "{}", *truncated, *invalid],
    )
    assert actual == [{"a": "x}"}, {"a": None}] + [None] * len(truncated + invalid)
