"""Parsing numbers out of text fields, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Characters trimmed from both ends of a field: space, tab and carriage return. Patterns here end
# in \z, as $ also matches before a line break at the end.
FIELD_BLANKS = r"^[ \t\r]+|[ \t\r]+\z"


def trim_field(c: Column) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return F.regexp_replace(c, FIELD_BLANKS, "")


def split_fields(line: Column) -> Column:
    """Comma-separated fields, trimmed, keeping empty and trailing fields."""
    return F.transform(F.split(line, ",", -1), trim_field)


def is_decimal(c: Column) -> Column:
    return c.rlike(rf"^({DECIMAL_NUMBER})\z")


def whole_number(c: Column) -> Column:
    """A decimal text that denotes a whole number, read exactly as BIGINT.

    ``12``, ``12.0`` and ``1.2E1`` all give 12, also above 2**53; a fractional
    value or one outside the BIGINT range gives NULL. Plain digits, the usual case,
    skip the costly look at fraction and exponent.
    """
    plain = F.when(c.rlike(r"^[+-]?[0-9]{1,18}\z"), c.try_cast("bigint"))
    return plain.when(is_decimal(c) & _is_whole(c), c.try_cast("decimal(38,18)").try_cast("bigint"))


def _is_whole(c: Column) -> Column:
    """Whether a decimal text has no fraction, judged by its digits: a cast would round a very small one away."""
    fraction = F.length(F.regexp_replace(F.regexp_extract(c, r"\.([0-9]*)", 1), r"0+\z", ""))
    zeros = F.length(F.regexp_extract(c, r"^[+-]?[0-9]*?(0*)(\.|[eE]|\z)", 1))
    exponent = F.coalesce(F.regexp_extract(c, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("int"), F.lit(0))
    return c.rlike(r"^[+-]?[0.]+([eE]|\z)") | F.when(fraction > 0, exponent >= fraction).otherwise(exponent >= -zeros)


def finite_double(c: Column) -> Column:
    """The nearest double of a decimal text, NULL unless it is finite."""
    d = c.try_cast("double")
    return F.when(is_decimal(c) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def text_to_double(c: Column) -> Column:
    """A text field as a double, where an empty (or NULL) field reads as 0.0.

    Any other text that is not a finite decimal number gives NULL.
    """
    t = trim_field(c)
    return F.when(c.isNull() | (t == ""), F.lit(0.0)).otherwise(finite_double(t))
