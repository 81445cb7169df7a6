"""Capture-host monitoring over the raw packet log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.decode import PACKET, malformed_reason, with_packet_bytes

MICROS_PER_MINUTE = 60_000_000


def minute_of(ts: Column) -> Column:
    """A timestamp truncated to its UTC minute, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def listener_load_per_minute(log: DataFrame, column: str = "string") -> DataFrame:
    """Rows, payload characters and malformed rows per listener and minute."""
    parsed = with_packet_bytes(log, column)
    bad = malformed_reason(F.col(column), F.col(PACKET)).isNotNull()
    return parsed.groupBy("listener", minute_of(F.col("received_at")).alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.length(column)), F.lit(0)).cast("bigint").alias("payload_chars"),
        F.count_if(bad).alias("malformed"),
    )
