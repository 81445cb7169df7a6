"""Where a lake folder keeps its raw tables.

A lake folder holds one Parquet table per raw input, named after it
(``packet_log.parquet``, ``races.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORICAL_MASTER = ("circuits", "drivers", "constructors", "race_status")
HISTORICAL_TRANSACTIONAL = ("races", "results", "lap_times", "pit_stops")
HISTORICAL_TABLES = HISTORICAL_MASTER + HISTORICAL_TRANSACTIONAL


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def raw_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(lake_dir, name))


def packet_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    return raw_table(spark, lake_dir, "packet_log")
