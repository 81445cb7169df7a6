"""Historical race jobs over a lake folder's raw race tables.

Each function takes ``(spark, lake_dir)`` and reads the raw tables it needs
from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import history, quality
from paddock.plans.tables import HISTORICAL_TABLES, raw_table


def _t(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return raw_table(spark, lake_dir, name)


def _all(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, lake_dir, name) for name in HISTORICAL_TABLES}


def race_winners(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.race_winners(_t(spark, lake_dir, "results"), _t(spark, lake_dir, "races"), _t(spark, lake_dir, "drivers"))


def season_driver_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.season_driver_points(_t(spark, lake_dir, "results"), _t(spark, lake_dir, "races"))


def season_constructor_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.season_constructor_points(_t(spark, lake_dir, "results"), _t(spark, lake_dir, "races"))


def standings_after_each_race(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.standings_after_each_race(_t(spark, lake_dir, "results"), _t(spark, lake_dir, "races"))


def fastest_lap_per_race(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.fastest_lap_per_race(_t(spark, lake_dir, "lap_times"))


def pit_stop_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.pit_stop_summary(_t(spark, lake_dir, "pit_stops"))


def pit_stop_durations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.pit_stop_durations(_t(spark, lake_dir, "pit_stops"))


def driver_career_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.driver_career_stats(_t(spark, lake_dir, "results"), _t(spark, lake_dir, "drivers"))


def circuit_race_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.circuit_race_counts(_t(spark, lake_dir, "races"), _t(spark, lake_dir, "circuits"))


def lap_position_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.lap_position_changes(_t(spark, lake_dir, "lap_times"), _t(spark, lake_dir, "results"))


def lap_time_consistency(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.lap_time_consistency(_t(spark, lake_dir, "lap_times"), _t(spark, lake_dir, "pit_stops"))


def lap_times_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.lap_times_dedup(_t(spark, lake_dir, "lap_times"))


def results_enriched(spark: SparkSession, lake_dir: str) -> DataFrame:
    t = _all(spark, lake_dir)
    return history.results_enriched(
        t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"], t["race_status"]
    )


def orphan_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    return history.orphan_references(_all(spark, lake_dir))


def table_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.profile_tables(_all(spark, lake_dir))


def historical_quality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return quality.historical_quality_report(_all(spark, lake_dir))
