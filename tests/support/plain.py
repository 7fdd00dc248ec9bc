"""Pure-Python, row-by-row reference implementations of field parsing and joins, used to verify Spark results."""

import math
import re
from collections.abc import Iterable

_BLANKS = "".join(map(chr, range(0x21)))


def parse_integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def number(text: str) -> float | None:
    text = text.strip(_BLANKS)
    if re.fullmatch(r"[+-]?(NaN|Infinity)", text):
        return float(text)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?", text):
        return float(text.rstrip("dDfF"))
    if re.fullmatch(
        r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[dDfF]?",
        text,
    ):
        try:
            return float.fromhex(text.rstrip("dDfF"))
        except OverflowError:
            return -math.inf if text.startswith("-") else math.inf
    return None


def parse_finite(text: str) -> float | None:
    value = number(text)
    return value if value is not None and math.isfinite(value) else None


def parse_records(lines: Iterable[str], delimiter: str = ";") -> list[list[str]]:
    """Split each line into fields, skipping lines with fewer than three."""
    return [fields for line in lines if len(fields := line.split(delimiter)) >= 3]


def reference_join(
    forced_lines: Iterable[str], object_lines: Iterable[str]
) -> list[str]:
    positions = parse_records(object_lines)
    return sorted(
        ";".join([m[0], m[2], o[1], o[2]])
        for m in parse_records(forced_lines)
        for o in positions
        if m[0] == o[0]
    )


def separation_arcsec(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the angular separation of two (ra, decl) positions from the chord between their unit vectors."""

    def to_unit_vector(ra: float, decl: float) -> tuple[float, ...]:
        ra, decl = math.radians(ra), math.radians(decl)
        return (
            math.cos(decl) * math.cos(ra),
            math.cos(decl) * math.sin(ra),
            math.sin(decl),
        )

    return 3600 * math.degrees(
        2 * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )
