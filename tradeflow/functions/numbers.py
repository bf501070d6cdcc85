"""Strict parsing of numbers held as text.

Spark's casts accept padding, ``NaN``, ``Infinity`` and other forms that the
trade files must not; these helpers first test the text against the exact
grammar and only then cast, so anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGRAL_FLOAT = r"^\s*([+-]?[0-9]+)(\.0+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_integer(text) -> Column:
    """Text is a decimal integer within the signed 64-bit range."""
    text = _col(text)
    return text.rlike(DECIMAL_INTEGER) & text.try_cast("bigint").isNotNull()


def is_decimal_number(text) -> Column:
    """Text is a decimal or scientific number."""
    return _col(text).rlike(DECIMAL_NUMBER)


def parse_long(text) -> Column:
    """Decimal integer text to bigint; anything else (or overflow) is null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def parse_double(text) -> Column:
    """Decimal or scientific number text to double; anything else is null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_integral_long(text) -> Column:
    """Trimmed integer text, optionally ending in ``.0``…, to bigint.

    Tolerates the float rendering (``1709683019133181.0``) that a staging
    writer produces for an integer column holding a null.
    """
    text = _col(text)
    digits = F.regexp_extract(text, _INTEGRAL_FLOAT, 1)
    return F.when(text.rlike(_INTEGRAL_FLOAT), digits.try_cast("bigint"))


def parse_trimmed_double(text) -> Column:
    """Trimmed decimal or scientific number text to double; else null."""
    text = _col(text)
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return parse_double(stripped)
