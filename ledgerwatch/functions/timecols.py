"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Windows over booking time order by whole microseconds since 1970-01-01 (local bank
time), computed from the calendar fields so the result never depends on the session
time zone, also around a clock change.  With integer microseconds an open window end ``(t, t + w]`` is exactly a
range frame offset of 1.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000


def micros(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * US_PER_SECOND + (F.date_part(F.lit("SECOND"), c) * US_PER_SECOND).cast("long")


def us(delta: timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * US_PER_SECOND + delta.microseconds


def ntz(value) -> Column:
    """A literal ``timestamp_ntz`` from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
