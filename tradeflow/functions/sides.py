"""Trade side encodings and the per-tick direction arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY = "buy"
SELL = "sell"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_side(side, other: int = 0) -> Column:
    """1 for a side that is exactly ``buy``; ``other`` for anything else, null included.

    ``other=0`` is the buy flag the original job sums; ``other=-1`` is the
    conventional signed encoding.  The comparison is case- and space-sensitive.
    """
    side = _col(side)
    return F.when(side == F.lit(BUY), F.lit(1)).otherwise(F.lit(other)).cast("int")


def side_is(side, value: str) -> Column:
    """True when the side is exactly ``value``; false for null."""
    return F.coalesce(_col(side) == F.lit(value), F.lit(False))


def notional(price, amount) -> Column:
    """price × amount; null when either is null."""
    return _col(price) * _col(amount)


def clamp(c, lower: int | None = -1, upper: int | None = None) -> Column:
    """Bound a value, keeping null as null (``least``/``greatest`` would not)."""
    c = _col(c)
    out = c
    if lower is not None and upper is not None:
        out = F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)
    elif lower is not None:
        out = F.when(c < lower, F.lit(lower)).otherwise(c)
    elif upper is not None:
        out = F.when(c > upper, F.lit(upper)).otherwise(c)
    return out.cast("bigint")


def volume_delta(direction, volume) -> Column:
    """direction × the whole tick's volume."""
    return _col(direction) * _col(volume)
