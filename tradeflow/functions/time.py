"""Epoch and time-text functions that never depend on the session time zone.

Trade times arrive as epoch microseconds (UTC).  Every function here works on
the epoch integer or on explicitly parsed text fields, so the same input gives
the same instant, date and text whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MS = 1_000
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

# Text layout of staged trade times: date, one space, time, optional fraction.
_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?\z"
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Floor division of a long by a positive constant, in whole numbers."""
    c = _col(c)
    return F.call_function("div", c, F.lit(n)) - F.when(c % n < 0, 1).otherwise(0)


def floor_to(c, unit_us: int) -> Column:
    """Floor epoch microseconds to a multiple of ``unit_us`` (still microseconds)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(unit_us))


def epoch_us_to_ms(c) -> Column:
    """Epoch microseconds to the epoch millisecond that contains them (floor)."""
    return floor_div(c, US_PER_MS)


def floor_to_millis(c) -> Column:
    """Epoch microseconds to a millisecond timestamp; floors, never rounds."""
    return F.timestamp_micros(floor_to(c, US_PER_MS))


def micros_to_timestamp(c) -> Column:
    """Epoch microseconds to a timestamp at microsecond grain."""
    return F.timestamp_micros(_col(c))


def minute_start(c) -> Column:
    """Epoch microseconds to the UTC minute that contains them, as a timestamp."""
    return F.timestamp_micros(floor_to(c, US_PER_MINUTE))


def utc_date(c) -> Column:
    """Epoch microseconds to their UTC calendar date."""
    return F.date_from_unix_date(floor_div(c, US_PER_DAY).cast("int"))


def utc_hour_of_day(c) -> Column:
    """Epoch microseconds to the UTC hour of day, 0 to 23."""
    return floor_div(F.pmod(_col(c), F.lit(US_PER_DAY)), US_PER_HOUR).cast("int")


def format_epoch(c) -> Column:
    """Render epoch microseconds as UTC text, ``yyyy-MM-dd HH:mm:ss.SSS``; finer digits are cut off.

    The text is put together from the UTC date and whole numbers, so neither the session time zone nor its clock
    changes can alter it.
    """
    day = F.pmod(_col(c), F.lit(US_PER_DAY))

    def part(unit_us: int, count: int, width: int = 2) -> Column:
        return F.lpad((floor_div(day, unit_us) % count).cast("string"), width, "0")

    clock = F.concat_ws(":", part(US_PER_HOUR, 24), part(US_PER_MINUTE, 60), part(US_PER_SECOND, 60))
    return F.concat(utc_date(c).cast("string"), F.lit(" "), clock, F.lit("."), part(US_PER_MS, 1000, 3))


def _fields(text: Column):
    parts = [F.regexp_extract(text, _TIME_TEXT, i) for i in range(1, 7)]
    fraction = F.regexp_extract(text, _TIME_TEXT, 8)
    matched = text.rlike(_TIME_TEXT)
    return matched, parts, fraction


def _wall_micros(parts, extra_us: Column) -> Column:
    """Micros since the epoch of a UTC wall-clock time, or null if impossible."""
    y, mo, d, h, mi, s = (p.cast("int") for p in parts)
    day = F.try_to_date(F.concat_ws("-", parts[0], parts[1], parts[2]), "yyyy-MM-dd")
    ok = (h < 24) & (mi < 60) & (s < 60) & day.isNotNull()
    us = (F.unix_date(day).cast("bigint") * F.lit(US_PER_DAY)
          + h.cast("bigint") * F.lit(US_PER_HOUR)
          + mi.cast("bigint") * F.lit(US_PER_MINUTE)
          + s.cast("bigint") * F.lit(US_PER_SECOND)
          + extra_us)
    return F.when(ok, us)


def parse_millis(text) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.f{1,3}]`` as a UTC instant.

    A short fraction is scaled (``.12`` is 120 ms).  More than three fraction
    digits, a ``T`` separator, a zone suffix, padding or an impossible date
    give null.  Nothing is rounded.
    """
    text = _col(text)
    matched, parts, fraction = _fields(text)
    ms = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 3, "0").cast("int"))
    us = _wall_micros(parts, ms.cast("bigint") * F.lit(US_PER_MS))
    return F.when(matched & (F.length(fraction) <= 3), F.timestamp_micros(us))


def round_to_millis(text, carry: bool = False) -> Column:
    """Round a time text's fraction half up to milliseconds.

    With ``carry=False`` (the staging job's behaviour) a fraction that rounds
    to 1000 ms becomes ``.000`` of the same second; with ``carry=True`` it
    moves to the next second.  Text that is not ``yyyy-MM-dd HH:mm:ss[.f+]``
    gives null.
    """
    text = _col(text)
    matched, parts, fraction = _fields(text)
    first3 = F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("int")
    fourth = F.when(F.length(fraction) >= 4, F.substring(fraction, 4, 1).cast("int")).otherwise(F.lit(0))
    ms = first3 + F.when(fourth >= 5, F.lit(1)).otherwise(F.lit(0))
    if not carry:
        ms = F.pmod(ms, F.lit(1000))
    us = _wall_micros(parts, ms.cast("bigint") * F.lit(US_PER_MS))
    return F.when(matched, F.timestamp_micros(us))


def epoch_seconds_or_zero(text) -> Column:
    """Whole UTC epoch seconds of a millisecond time text; 0 for null or empty text."""
    text = _col(text)
    parsed = parse_millis(text)
    return (F.when(text.isNull() | (text == ""), F.lit(0).cast("bigint"))
            .otherwise(floor_div(F.unix_micros(parsed), US_PER_SECOND)))


def time_text_format(text) -> Column:
    """Name the layout of a trade-time text: null, ms, us, seconds, iso or other."""
    text = _col(text)
    base = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (F.when(text.isNull() | (text == ""), F.lit("null"))
            .when(text.rlike(base + r"\.[0-9]{3}\z"), F.lit("ms"))
            .when(text.rlike(base + r"\.[0-9]{6}\z"), F.lit("us"))
            .when(text.rlike(base + r"\z"), F.lit("seconds"))
            .when(text.rlike(_ISO_TEXT), F.lit("iso"))
            .otherwise(F.lit("other")))
