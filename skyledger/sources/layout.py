"""Declarative record layouts for delimited text: field positions, data types and validation rules."""

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.fields import (
    fields,
    finite_number,
    has_fields,
    integer,
    number,
)


class Kind(Enum):
    """The data type that a field is parsed as."""

    TEXT = auto()
    INTEGER = auto()
    NUMBER = auto()
    FINITE = auto()


class EmptyPolicy(Enum):
    """How to handle an empty numeric field that has no default value."""

    INVALID = auto()
    NULL = auto()


_PARSERS = {Kind.INTEGER: integer, Kind.NUMBER: number, Kind.FINITE: finite_number}


@dataclass(frozen=True)
class Field:
    """A field at a 1-based position in a delimited line.

    A line is rejected if a ``required`` field is missing or invalid. Invalid values are reported with
    ``reason``, which defaults to ``bad_<name>``. Missing or invalid optional fields become null.
    """

    position: int
    name: str
    kind: Kind = Kind.TEXT
    on_empty: EmptyPolicy | int | float = EmptyPolicy.INVALID
    required: bool = True
    reason: str | None = None

    def __post_init__(self) -> None:
        if self.position < 1:
            raise ValueError(
                f"field positions start at 1, got {self.position} for {self.name}"
            )

    def value(self, text: Column) -> Column:
        """Parse raw text as this field's data type."""
        if self.kind is Kind.TEXT:
            return text
        parsed = _PARSERS[self.kind](text)
        if isinstance(self.on_empty, EmptyPolicy):
            return parsed
        default_value = (
            int(self.on_empty) if self.kind is Kind.INTEGER else float(self.on_empty)
        )
        return F.when(text == "", default_value).otherwise(parsed)

    def is_invalid(self, text: Column, value: Column) -> Column:
        """Check whether the field fails validation, given its raw text and parsed value."""
        return (
            value.isNull() & (text != "")
            if self.on_empty is EmptyPolicy.NULL
            else value.isNull()
        )


@dataclass(frozen=True)
class Layout:
    """A single-character delimiter and the fields to parse, in validation order."""

    delimiter: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in "\r\n":
            raise ValueError(
                f"the delimiter must be one character and no line end: {self.delimiter!r}"
            )
        if not self.fields or len(set(self.names)) < len(self.fields):
            raise ValueError(
                f"a layout needs fields with distinct names, got {self.names}"
            )

    @property
    def names(self) -> list[str]:
        """The column names of the parsed fields."""
        return [field.name for field in self.fields]

    def position_of(self, name: str) -> int:
        """Return the 1-based position of the named field."""
        return self.fields[self.names.index(name)].position

    def extended(self, *extra_fields: Field) -> "Layout":
        """Return a copy with ``extra_fields`` added, replacing existing fields of the same name."""
        fields_by_name = {field.name: field for field in (*self.fields, *extra_fields)}
        return replace(self, fields=tuple(fields_by_name.values()))


def parse_lines(lines_df: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason comes from the first failed check: ``blank``, ``short``, or a required field's reason.
    With ``strict``, the first rejected line fails the job instead.
    """
    raw_cols = fields(
        F.col("line_text"),
        [field.position for field in layout.fields],
        layout.delimiter,
    )
    df = lines_df.withColumns(dict(zip(layout.names, raw_cols)))
    reason = _rejection_reason(layout)
    if strict:
        reason = F.when(
            reason.isNotNull(), F.raise_error(_rejection_message(lines_df, reason))
        ).cast("string")
    numeric_fields = [field for field in layout.fields if field.kind is not Kind.TEXT]
    if not numeric_fields:
        return df.withColumn("reason", reason)

    value_cols = {
        _value_column(field): field.value(F.col(field.name)) for field in numeric_fields
    }
    output_cols = {
        field.name: F.col(_value_column(field)) for field in numeric_fields
    } | {"reason": reason}
    # Catalyst inlines a projection's expressions into every filter it pushes down, which would parse
    # each number several times. This single-row generator blocks predicate pushdown on its output columns.
    pushdown_barrier = F.inline_outer(
        F.array(F.struct(*[col.alias(name) for name, col in output_cols.items()]))
    )
    return df.withColumns(value_cols).select(
        *[name for name in df.columns if name not in output_cols], pushdown_barrier
    )


def parse_valid_lines(
    lines_df: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Parse lines into typed columns and keep only those that pass validation."""
    return (
        parse_lines(lines_df, layout, strict)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def _value_column(field: Field) -> str:
    return f"_{field.name}_value"


def _rejection_reason(layout: Layout) -> Column:
    """Build the rejection reason from the raw text columns (named after the fields) and parsed value columns."""
    required_fields = [field for field in layout.fields if field.required]
    if not required_fields:
        return F.lit(None).cast("string")
    line = F.col("line_text")
    last = max(required_fields, key=lambda field: field.position)
    numeric_fields = [field for field in required_fields if field.kind is not Kind.TEXT]
    is_short = (
        F.col(last.name).isNull()
        if numeric_fields
        else ~has_fields(line, last.position, layout.delimiter)
    )
    reason = F.when(is_short, F.when(line == "", "blank").otherwise("short"))
    for field in numeric_fields:
        is_invalid = field.is_invalid(F.col(field.name), F.col(_value_column(field)))
        reason = reason.when(is_invalid, field.reason or f"bad_{field.name}")
    return reason


def _rejection_message(lines_df: DataFrame, reason: Column) -> Column:
    location = F.concat_ws(
        ":", *[name for name in ("file_path", "line_no") if name in lines_df.columns]
    )
    return F.format_string(
        "rejected line (%s) at %s: %s", reason, location, "line_text"
    )
