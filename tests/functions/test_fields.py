import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import fields
from skyledger.functions.comparisons import (
    equal_to,
    greater_than,
    strictly_between,
    less_than,
)
from skyledger.sources.tables import literal_table
from tests.support import plain
from tests.support.awkward import IDS, INVALID_NUMBERS, NUMBERS

NUMBER_TOKENS = [
    "0",
    "1",
    "9",
    "+",
    "-",
    ".",
    "e",
    "E",
    "0x",
    "p",
    "d",
    "F",
    " ",
    "\t",
    "NaN",
    "Infinity",
    "inf",
    "٣",
    "a",
]
number_strings = st.lists(
    st.lists(st.sampled_from(NUMBER_TOKENS), max_size=6).map("".join),
    min_size=100,
    max_size=300,
)


def evaluate(spark, texts, *columns):
    return [
        tuple(row)
        for row in literal_table(spark, zip(texts), "text string")
        .select(*columns)
        .collect()
    ]


def assert_parsed_like_plain_python(spark, texts):
    parsers = fields.integer, fields.number, fields.finite_number
    parsed = evaluate(
        spark, texts, "text", *[parse(F.col("text")) for parse in parsers]
    )
    expected = [
        (text, plain.parse_integer(text), plain.number(text), plain.parse_finite(text))
        for text in texts
    ]
    assert list(map(repr, parsed)) == list(map(repr, expected))


def test_numeric_parsers_match_reference_on_known_inputs(spark):
    assert_parsed_like_plain_python(
        spark, [*NUMBERS, *INVALID_NUMBERS, *IDS, "1e999", "1e-999", "0x1p9999", "7\n"]
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(texts=number_strings)
def test_numeric_parsers_match_reference_on_generated_inputs(spark, texts):
    assert_parsed_like_plain_python(spark, texts)


@pytest.mark.parametrize("delimiter", [",", ";", "|", ".", "\t", "§"])
@pytest.mark.parametrize("positions", [[1, 3], [1, 2, 3, 4, 5]])
def test_splits_fields_on_delimiter(spark, delimiter, positions):
    records = [
        [""],
        ["a"],
        ["", ""],
        ["a", "b", ""],
        ['"a', 'b"', " é ", "", ""],
        list("abcdefg"),
    ]
    lines = [delimiter.join(record) for record in records]
    line = F.col("text")
    columns = [
        *fields.fields(line, positions, delimiter),
        fields.field_count(line, delimiter),
    ]
    expected = [
        (
            *[record[pos - 1] if pos <= len(record) else None for pos in positions],
            len(record),
            len(record) >= 3,
        )
        for record in records
    ]
    assert (
        evaluate(spark, lines, *columns, fields.has_fields(line, 3, delimiter))
        == expected
    )


def test_join_fields_writes_null_as_empty_field(spark):
    assert evaluate(
        spark, [None], fields.join_fields(";", F.lit(1), "text", F.lit("z"))
    ) == [("1;;z",)]


def test_comparisons_follow_ieee_rules_for_nan(spark):
    values = [-math.inf, -0.0, 0.0, 0.17, 0.175, 0.18, math.inf, math.nan]
    pairs = [(value, bound) for value in values for bound in values]
    value, bound = F.col("value"), F.col("bound")
    predicates = [
        greater_than(value, bound),
        less_than(value, bound),
        equal_to(value, bound),
        strictly_between(value, 0.17, bound),
    ]
    results = (
        literal_table(spark, pairs, "value double, bound double")
        .select(*predicates)
        .collect()
    )
    assert list(map(tuple, results)) == [
        (a > b, a < b, a == b, 0.17 < a < b) for a, b in pairs
    ]
