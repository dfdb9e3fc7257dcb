"""Normalisation and parsing of the raw report text columns.

Raw extracts carry every field as text.  Codes arrive padded and in mixed case; numbers
arrive as free text (``UNK``, ``5d``, ``1,5``, ``NaN``).  These helpers turn them into
comparable codes and doubles without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else (5d, 1,5, NaN, inf, 0x1p3) is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: str | Column) -> Column:
    """Trim outer U+0020 spaces and upper-case; tabs and other characters stay."""
    return F.upper(F.trim(_col(c)))


def parse_decimal(c: str | Column) -> Column:
    """Text to double when, spaces trimmed, it is a plain decimal literal; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def normalize_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each named code column by its trimmed, upper-cased form."""
    return df.withColumns({c: normalize_code(c) for c in cols})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each named text column by its parsed double (NULL when not a number)."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def convert_units(
    value: str | Column, unit: str | Column, table: Iterable[tuple[str, str, float]]
) -> Column:
    """Convert ``value`` by a normalised ``unit`` code using rows (code, op, factor).

    ``op`` is ``*`` or ``/``: the conversion divides where the unit is defined by a
    divisor, so a bound such as 0.25 mg stays exact instead of drifting through a
    reciprocal.  Unknown or NULL units give NULL.
    """
    v = _col(value)
    u = _col(unit)
    expr = None
    for code, op, factor in table:
        converted = v * F.lit(factor) if op == "*" else v / F.lit(factor)
        expr = (F.when(u == code, converted) if expr is None
                else expr.when(u == code, converted))
    return expr if expr is not None else F.lit(None).cast("double")


def first_non_blank(*cols: str | Column) -> Column:
    """First argument that is neither NULL nor empty after normalisation."""
    return F.coalesce(*[F.nullif(normalize_code(c), F.lit("")) for c in cols])


def recode(c: str | Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Map values to labels; values not in ``mapping`` become ``default`` (or stay)."""
    col = _col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    if expr is None:
        return col if default is None else default
    return expr.otherwise(col if default is None else default)


def mask_out_of_range(
    value: str | Column, group: str | Column, ranges: Iterable[tuple[str, float, float]]
) -> Column:
    """Keep ``value`` only when it lies in its group's inclusive range; else NULL."""
    v = _col(value)
    g = _col(group)
    expr = None
    for key, lo, hi in ranges:
        cond = (g == key) & v.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if expr is not None else F.lit(None).cast("double")
