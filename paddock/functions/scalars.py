"""Scalar column helpers shared by the feature and history operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The historical CSV files write a missing value as this text.
MISSING_MARKER = "\\N"

# Track length used when a lap distance is turned into a share of the lap.
DEFAULT_TRACK_LENGTH_M = 5793


def as_percent(fraction: Column) -> Column:
    """A 0..1 pedal fraction as percent, in double."""
    return fraction.cast("double") * 100


def ms_to_seconds(ms: Column) -> Column:
    return ms.cast("double") / 1000.0


def lap_percent(distance_m: Column, track_length_m: float = DEFAULT_TRACK_LENGTH_M) -> Column:
    """Share of the lap completed, in percent; not clamped, so it can pass 100."""
    return (distance_m.cast("double") / F.lit(track_length_m)) * 100


def clean_text(value: Column) -> Column:
    """Trim white space around a text value and turn the missing marker into null."""
    trimmed = F.btrim(value.cast("string"), F.lit(" \t\n\r\f\v"))
    return F.when(trimmed != F.lit(MISSING_MARKER), trimmed)


def parse_long(value: Column) -> Column:
    """Integer text to bigint; null when missing or unparsable."""
    return clean_text(value).try_cast("bigint")


def parse_int(value: Column) -> Column:
    return clean_text(value).try_cast("int")


def parse_double(value: Column) -> Column:
    return clean_text(value).try_cast("double")
