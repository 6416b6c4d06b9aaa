"""Time-of-day parsing and formatting as Spark column expressions.

Times of day travel as BIGINT microseconds since midnight (``t_us``): exact,
time-zone free and cheap to compare, bucket and sort. Everything here is a
built-in expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookdepth.schema import US_PER_DAY

# H:M:S with one or two digits per field, an optional 1-6 digit fraction of a
# second, and white space allowed around the whole value.
TIME_OF_DAY_PATTERN = r"^\s*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?\s*$"
_TIME_RE = re.compile(TIME_OF_DAY_PATTERN, re.ASCII)


# White space ignored around a time: the characters of Java's ``\s``.
_OUTER_SPACE = " \t\n\u000b\f\r"
# The trimmed form: H:M:S with an optional fraction, digits only.
_STRICT_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?$"


def parse_time_of_day(text: Column | str) -> Column:
    """Microseconds since midnight, or NULL when the text is not a valid time.

    Hours must be below 24 and minutes and seconds below 60; anything else,
    NULL or empty text gives NULL. One pattern match validates the shape, and
    the time is read as one of 1 January 1970 in UTC. Filters and columns that
    use a time each read it anew, so this has to be cheap.
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.btrim(c, F.lit(_OUTER_SPACE))
    instant = F.concat(F.lit("1970-01-01 "), t, F.lit("Z")).try_cast("timestamp")
    return F.when(t.rlike(_STRICT_PATTERN), F.unix_micros(instant))


def parse_time_value(text: str | None) -> int | None:
    """Driver-side twin of :func:`parse_time_of_day` for call arguments."""
    if text is None:
        return None
    m = _TIME_RE.match(text)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if h >= 24 or mi >= 60 or s >= 60:
        return None
    frac = int((m.group(4) or "").ljust(6, "0"))
    return ((h * 60 + mi) * 60 + s) * 1_000_000 + frac


def time_arg(value: str | int) -> int:
    """A time argument as microseconds: an int passes through, text is parsed."""
    if isinstance(value, int):
        if not 0 <= value < US_PER_DAY:
            raise ValueError(f"time of day out of range: {value}")
        return value
    us = parse_time_value(value)
    if us is None:
        raise ValueError(f"unreadable time of day: {value!r}")
    return us


def format_time_label(tick_us: Column | str) -> Column:
    """``HH:MM:SS.ffffff`` label for a microsecond time of day."""
    c = F.col(tick_us) if isinstance(tick_us, str) else tick_us
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        (c / 3_600_000_000).cast("bigint"),
        (c / 60_000_000).cast("bigint") % 60,
        (c / 1_000_000).cast("bigint") % 60,
        c % 1_000_000,
    )


def event_instant_us(session_date: Column | str, t_us: Column | str) -> Column:
    """Microseconds since the epoch (UTC) of a time of day on a session date."""
    d = F.col(session_date) if isinstance(session_date, str) else session_date
    t = F.col(t_us) if isinstance(t_us, str) else t_us
    return F.unix_date(d).cast("bigint") * US_PER_DAY + t
