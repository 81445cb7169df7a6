"""The historical race tables as a lake: bronze, silver, quarantine and gold.

Bronze holds the CSV files as they are.  Silver holds typed rows whose references
all lead to a silver row.  The others are set aside with the columns that lead
nowhere, and since the tables are built masters first, whatever refers to a row
that was set aside follows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.history import FOREIGN_KEYS, typed
from paddock.plans.tables import HISTORICAL_TABLES
from paddock.session import join_path, stored
from paddock.sources.csv import read_csv
from paddock.sources.lake import read_table, write_table

QUARANTINE = "quarantine"
GOLD = "gold_race_entries"


def with_missing_references(df: DataFrame, table: str, masters: dict[str, DataFrame]) -> DataFrame:
    """Add ``missing``: the columns of a row whose id has no row in its master table.

    A null refers to nothing, so nothing is missing.
    """
    marks = []
    for _, column, master, key in (fk for fk in FOREIGN_KEYS if fk[0] == table):
        found = f"{column} found"
        ids = masters[master].select(F.col(key).alias(column)).distinct().withColumn(found, F.lit(True))
        df = df.join(ids, column, "left")
        marks.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(column)))
    missing = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")
    return df.withColumn("missing", missing)


def race_entries(results: DataFrame, races: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row for each result, with its race, laps and pit stops, from silver tables."""
    entry = ["raceId", "driverId"]
    laps = lap_times.groupBy(*entry).agg(
        F.count(F.lit(1)).alias("timed_laps"), F.min("milliseconds").cast("bigint").alias("best_lap_ms")
    )
    stops = pit_stops.groupBy(*entry).agg(F.count(F.lit(1)).alias("pit_stops"), F.sum("milliseconds").alias("pit_ms"))
    joined = results.join(races.select("raceId", "circuitId", "year"), "raceId", "left").join(laps, entry, "left").join(stops, entry, "left")
    return joined.select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "circuitId",
        "year",
        F.col("grid").cast("int").alias("grid"),
        F.col("positionOrder").cast("int").alias("position_order"),
        "points",
        F.coalesce("timed_laps", F.lit(0)).cast("bigint").alias("timed_laps"),
        "best_lap_ms",
        F.coalesce("pit_stops", F.lit(0)).cast("bigint").alias("pit_stops"),
        F.coalesce("pit_ms", F.lit(0)).cast("bigint").alias("pit_ms"),
    )


def refresh_historical_lake(
    spark: SparkSession, csv_paths: dict[str, str], lake_path: str, prefix: str = ""
) -> DataFrame:
    """Build all layers from the eight CSV files, replacing earlier tables; returns gold.

    Tables are named ``bronze_<table>``, ``silver_<table>``, ``quarantine`` and
    ``gold_race_entries``, each after ``prefix``.  Quarantined rows keep their typed
    values as JSON, so one table holds those of all tables.
    """
    # Masters come before the tables that refer to them.
    silver: dict[str, DataFrame] = {}
    aside = []
    for table in HISTORICAL_TABLES:
        bronze = f"{prefix}bronze_{table}"
        write_table(read_csv(spark, csv_paths[table]), bronze, path=join_path(lake_path, "bronze", table))
        rows = typed(read_table(spark, bronze), table).distinct()
        columns = rows.columns
        marked = stored(with_missing_references(rows, table, silver))
        write_table(
            marked.where(F.size("missing") == 0).select(*columns),
            f"{prefix}silver_{table}",
            path=join_path(lake_path, "silver", table),
        )
        silver[table] = read_table(spark, f"{prefix}silver_{table}")
        lost = marked.where(F.size("missing") > 0)
        aside.append(lost.select(F.lit(table).alias("table_name"), "missing", F.to_json(F.struct(*columns)).alias("row")))
    write_table(reduce(DataFrame.unionByName, aside), f"{prefix}{QUARANTINE}", path=join_path(lake_path, QUARANTINE))
    gold = race_entries(silver["results"], silver["races"], silver["lap_times"], silver["pit_stops"])
    write_table(gold, f"{prefix}{GOLD}")
    return read_table(spark, f"{prefix}{GOLD}")
