"""Packet log sources.

A packet log is any table with a text column of base64 packets (``string``
by default).  Capture hosts write it as JSON lines; an archive may hold it
as Parquet.  JSON is always read with a declared schema: inferring one
costs an extra pass over every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKET_COLUMN = "string"

# Fields of a captured log line.  Only the packet text is needed to decode.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("string", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("listener", T.StringType(), True),
    ]
)


def packet_schema(column: str = PACKET_COLUMN, extra: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType([T.StructField(column, T.StringType(), True)] + list(extra or []))


def read_packets(
    spark: SparkSession,
    path: str | list[str],
    column: str = PACKET_COLUMN,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan JSON-lines packet logs by folder, file or glob.

    One row per line; the packet text is kept exactly as written (escaped
    line breaks inside it included).  Other fields are read only if the
    schema declares them.
    """
    declared = schema if schema is not None else packet_schema(column)
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(declared).option("mode", "PERMISSIVE").json(paths)


def write_packets_json(log: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write a packet log as JSON lines (one object per row)."""
    chosen = columns or list(log.columns)
    log.select(*chosen).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
