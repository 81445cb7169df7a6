"""Clock texts for session and lap times.

All clocks are built with integer arithmetic and ``format_string`` rather
than Spark's date functions, so they do not depend on the session time
zone and never go through a float that could round milliseconds away.
Clocks wrap at 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _finite_non_negative(value: Column) -> Column:
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value >= 0)
        & (value != F.lit(float("inf")))
    )


def clock(ms: Column) -> Column:
    """Milliseconds as ``HH:mm:ss.SSS``, modulo 24 hours."""
    day_ms = F.pmod(ms.cast("bigint"), F.lit(MS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(day_ms / 3_600_000).cast("int"),
        F.floor(day_ms / 60_000).cast("int") % 60,
        F.floor(day_ms / 1000).cast("int") % 60,
        (day_ms % 1000).cast("int"),
    )


def session_time(seconds: Column) -> Column:
    """Session seconds floored to whole seconds as ``HH:mm:ss:000``.

    Null when the time is negative or not finite.
    """
    value = seconds.cast("double")
    day_s = F.floor(F.pmod(value, F.lit(float(SECONDS_PER_DAY)))).cast("int")
    text = F.format_string(
        "%02d:%02d:%02d:000", (day_s / 3600).cast("int"), (day_s / 60).cast("int") % 60, day_s % 60
    )
    return F.when(_finite_non_negative(value), text)


def session_clock(seconds: Column) -> Column:
    """Session seconds as ``HH:mm:ss.SSS`` from floor(seconds * 1000) ms.

    Null when the time is negative or not finite.
    """
    value = seconds.cast("double") * 1000.0
    day_ms = F.floor(F.pmod(value, F.lit(float(MS_PER_DAY))))
    return F.when(_finite_non_negative(value), clock(day_ms))


def second_bucket(clock_text: Column) -> Column:
    """Cut a clock text down to whole seconds, ``HH:mm:ss``."""
    return F.substring(clock_text, 1, 8)


def clock_to_ms(text: Column) -> Column:
    """Parse ``[[H:]M:]S[.fff]`` text to whole milliseconds (rounded).

    Used for historical lap and pit-stop times written as ``1:22.065`` or as
    plain seconds such as ``22.507``.  Unparsable text gives null.
    """
    parts = F.split(F.trim(text), ":")
    n = F.size(parts)
    last = F.element_at(parts, -1).try_cast("decimal(20,6)")
    minutes = F.when(n >= 2, F.element_at(parts, -2).try_cast("bigint")).otherwise(F.lit(0))
    hours = F.when(n >= 3, F.element_at(parts, -3).try_cast("bigint")).otherwise(F.lit(0))
    total = (hours * 3600 + minutes * 60).cast("decimal(20,6)") + last
    return F.when(n <= 3, F.round(total * 1000, 0).cast("bigint"))
