"""Extract fields from delimited lines and parse them as integers or doubles.

Field positions are 1-based. There is no quoting, escaping or trimming, and empty fields count, even
trailing ones. Spark's CSV reader follows none of these rules, so lines are split here instead.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Spark's casts are more lenient (" 5", "inf", "nan") and incur the cost of
# an exception for every rejected value, so values are checked against a regex before casting.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEXADECIMAL_PATTERN = (
    r"0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?[0-9]++"
)
_NUMBER_PATTERN = rf"^[\x00-\x20]*+[+-]?(?:(?:{_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[dDfF]?|NaN|Infinity)[\x00-\x20]*+\z"

# Lines never contain a line feed, so one is appended as a sentinel field to detect missing fields.
_END_SENTINEL = "\n"


def extract_field(line: Column, position: int, delimiter: str) -> Column:
    """Return one field, or null if the line is too short, without materializing the other fields."""
    if position == 1:
        return F.substring_index(line, delimiter, 1)
    with_sentinel = F.concat(line, F.lit(delimiter + _END_SENTINEL))
    text = F.substring_index(
        F.substring_index(with_sentinel, delimiter, position), delimiter, -1
    )
    return F.nullif(text, F.lit(_END_SENTINEL))


def split_fields(line: Column, delimiter: str, max_splits: int | None = None) -> Column:
    """Split a line into an array of fields. Any remainder after ``max_splits`` fields is one final element."""
    pattern = delimiter if delimiter.isspace() else re.escape(delimiter)
    return F.split(line, pattern, -1 if max_splits is None else max_splits + 1)


def fields(line: Column, positions: Sequence[int], delimiter: str) -> list[Column]:
    """Extract several fields: individually if there are only a few, otherwise with a single split."""
    max_position = max(positions)
    if sum(positions) <= 2 * max_position:
        return [extract_field(line, position, delimiter) for position in positions]
    values = split_fields(line, delimiter, max_position)
    return [F.get(values, position - 1) for position in positions]


def has_fields(line: Column, count: int, delimiter: str) -> Column:
    """Check whether the line has at least ``count`` fields. A blank line has one field."""
    if count <= 1:
        return line.isNotNull()
    return F.octet_length(
        F.substring_index(line, delimiter, count - 1)
    ) < F.octet_length(line)


def field_count(line: Column, delimiter: str) -> Column:
    """Return the number of fields, which is the number of delimiters plus one."""
    return F.size(split_fields(line, delimiter))


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a Java floating-point literal, including ``NaN`` and ``Infinity``, as a double; null if invalid."""
    # Fast path: the cast is exact for text that starts with a digit, so nearly all values skip the regex.
    starts_with_digit = text.between("0", ":") | text.between("-0", "-:")
    return F.when(
        starts_with_digit | text.rlike(_NUMBER_PATTERN), text.try_cast("double")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    # The modulo preserves finite values and turns infinite ones into NaN, evaluating `value` only once.
    return F.nanvl(value % math.inf, F.lit(None))


def finite_number(text: Column) -> Column:
    """Parse like ``number``, but return null for NaN and infinite values."""
    return finite_or_null(number(text))


def join_fields(delimiter: str, *columns: Column | str) -> Column:
    """Concatenate values into a delimited line. Nulls become empty fields to preserve field positions."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.concat_ws(
        delimiter, *[F.coalesce(value.cast("string"), F.lit("")) for value in values]
    )
