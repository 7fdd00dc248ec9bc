import pytest
from pyspark.errors import PySparkException

from skyledger.sources.layout import (
    EmptyPolicy,
    Field,
    Kind,
    Layout,
    parse_lines,
    parse_valid_lines,
)
from tests.support.compare import get_physical_plan
from tests.support.tables import make_single_file_table

LAYOUT = Layout(
    "|",
    (
        Field(1, "id", Kind.INTEGER),
        Field(2, "stand_in", Kind.NUMBER, on_empty=-1),
        Field(3, "unknown", Kind.FINITE, on_empty=EmptyPolicy.NULL, reason="no_good"),
        Field(5, "extra", Kind.NUMBER, required=False),
    ),
)


def test_parse_lines_returns_values_and_first_rejection_reason(spark):
    expected = {
        "1|2|3|x|5": (1, 2.0, 3.0, 5.0, None),
        "1||": (1, -1.0, None, None, None),
        "1|2|3||junk": (1, 2.0, 3.0, None, None),
        "": (None, None, None, None, "blank"),
        "x|2": (None, 2.0, None, None, "short"),
        "|junk|": (None, None, None, None, "bad_id"),
        "1|junk|junk": (1, None, None, None, "bad_stand_in"),
        "1|2|NaN": (1, 2.0, None, None, "no_good"),
    }
    parsed = (
        parse_lines(make_single_file_table(spark, expected), LAYOUT)
        .select("line_text", *LAYOUT.names, "reason")
        .collect()
    )
    assert {row[0]: row[1:] for row in parsed} == expected


@pytest.mark.parametrize("layout", [LAYOUT, Layout("|", (Field(3, "text"),))])
def test_strict_parsing_reports_rejected_line(spark, layout):
    assert (
        parse_valid_lines(
            make_single_file_table(spark, ["1|2|3"]), layout, strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        PySparkException, match=r"rejected line \(short\) at lines.csv:2: 1\|2"
    ):
        parse_valid_lines(
            make_single_file_table(spark, ["1|2|3", "1|2"]), layout, strict=True
        ).count()


def test_filter_on_parsed_column_does_not_reparse(spark):
    lines_df = spark.range(1).selectExpr("CAST(id AS string) AS line_text")
    plan = get_physical_plan(
        parse_valid_lines(lines_df, Layout(",", (Field(1, "x", Kind.NUMBER),))).filter(
            "x > 1 AND x < 2"
        )
    )
    assert plan.count("try_cast") == 1


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field(0, "a"),
        lambda: Layout("", (Field(1, "a"),)),
        lambda: Layout("\n", (Field(1, "a"),)),
        lambda: Layout(",", ()),
        lambda: Layout(",", (Field(1, "a"), Field(2, "a"))),
    ],
)
def test_rejects_invalid_layouts(declare):
    with pytest.raises(ValueError):
        declare()
