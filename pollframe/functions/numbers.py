"""Parsing of typed numbers that may use a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent and surrounding whitespace.
NUMBER = r"^(?U)[\s\x{1c}-\x{1f}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{1c}-\x{1f}]*$"


def is_finite(col: Column) -> Column:
    return F.abs(col) < F.lit(float("inf"))


def parse_number(col: Column) -> Column:
    """The cell as a finite double after every ',' becomes '.', else NULL.

    The text must be a plain decimal number: Spark's own cast would also accept forms such as
    ``1d``, ``0x1p3`` or ``nan``, so the text is gated by a pattern first.
    """
    text = F.translate(col, ",", ".")
    digits = F.regexp_extract(text, NUMBER, 1)
    value = F.when(digits != "", digits.try_cast("double"))
    return F.when(is_finite(value), value)
