"""Classifying and splitting raw trade CSV lines.

A raw venue file is read as lines (see ``tradeflow.sources.rawlines``).  These
functions decide what each line is and cut a data line into its eight typed
fields, so that parsing, validation, profiling and type inference all share
one definition of a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.numbers import is_decimal_integer, is_decimal_number, parse_double, parse_long

# The header every raw trade file starts with, in column order.
TRADE_COLUMNS = ["exchange", "symbol", "timestamp", "local_timestamp", "id", "side", "price", "amount"]
HEADER = ",".join(TRADE_COLUMNS)
FIELD_COUNT = len(TRADE_COLUMNS)

# Validation reasons, in the order they are tested.
REASON_FIELD_COUNT = "field_count"
REASON_MISSING_TIMESTAMP = "missing_timestamp"
REASON_BAD_NUMBER = "bad_number"
REASON_OK = "ok"

_BOM = "﻿"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    line = _col(line)
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\A" + _BOM, "")


def is_header(clean) -> Column:
    return _col(clean) == F.lit(HEADER)


def is_blank(clean) -> Column:
    return _col(clean) == F.lit("")


def is_data(clean) -> Column:
    """Neither blank nor a header line."""
    clean = _col(clean)
    return ~is_blank(clean) & ~is_header(clean)


def split_fields(clean) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(_col(clean), ",", -1)


def field_values(clean) -> Column:
    """The fields of a line as an array: wrapping double quotes removed, empty fields null."""
    def one(f):
        u = F.when(f.rlike(r'^".*"$'), F.regexp_extract(f, r'^"(.*)"$', 1)).otherwise(f)
        return F.when(u != "", u)
    return F.transform(split_fields(clean), one)


def is_quoted(fields: Column) -> Column:
    """Any field of the split line is wrapped in double quotes."""
    return F.exists(fields, lambda f: f.rlike(r'^".*"$'))


def values_at(values) -> list[Column]:
    """The eight values of a :func:`field_values` array (null beyond its end)."""
    values = _col(values)
    return [F.try_element_at(values, F.lit(i + 1)) for i in range(FIELD_COUNT)]


def line_reason(field_count, values) -> Column:
    """First validation reason for a data line, from its field count and :func:`field_values`."""
    v = values_at(values)
    ts, lts, price, amount = v[2], v[3], v[6], v[7]

    def bad_int(x):
        return x.isNotNull() & ~is_decimal_integer(x)

    def bad_num(x):
        return x.isNotNull() & ~is_decimal_number(x)

    return (F.when(_col(field_count) != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
            .when(ts.isNull(), F.lit(REASON_MISSING_TIMESTAMP))
            .when(bad_int(ts) | bad_int(lts) | bad_num(price) | bad_num(amount), F.lit(REASON_BAD_NUMBER))
            .otherwise(F.lit(REASON_OK)))


def typed_fields(values) -> list[Column]:
    """The eight values typed as the trade schema, unparseable values null."""
    ex, sym, ts, lts, tid, side, price, amount = values_at(values)
    return [
        ex.alias("exchange"),
        sym.alias("symbol"),
        parse_long(ts).alias("timestamp"),
        parse_long(lts).alias("local_timestamp"),
        tid.alias("id"),
        side.alias("side"),
        parse_double(price).alias("price"),
        parse_double(amount).alias("amount"),
    ]
