"""Historical race queries against their reference SQL run in DuckDB."""

import os

import duckdb
import pytest

from paddock.operators import history as H
from paddock.plans import history as jobs
from paddock.plans.tables import HISTORICAL_TABLES
from tests import brute
from tests.conftest import data_dir

PAIRS = [
    (jobs.race_winners, H.RACE_WINNERS_SQL),
    (jobs.season_driver_points, H.SEASON_DRIVER_POINTS_SQL),
    (jobs.season_constructor_points, H.SEASON_CONSTRUCTOR_POINTS_SQL),
    (jobs.standings_after_each_race, H.STANDINGS_AFTER_EACH_RACE_SQL),
    (jobs.lap_times_dedup, H.LAP_TIMES_DEDUP_SQL),
    (jobs.fastest_lap_per_race, H.FASTEST_LAP_PER_RACE_SQL),
    (jobs.pit_stop_summary, H.PIT_STOP_SUMMARY_SQL),
    (jobs.pit_stop_durations, H.PIT_STOP_DURATIONS_SQL),
    (jobs.driver_career_stats, H.DRIVER_CAREER_STATS_SQL),
    (jobs.circuit_race_counts, H.CIRCUIT_RACE_COUNTS_SQL),
    (jobs.lap_position_changes, H.LAP_POSITION_CHANGES_SQL),
    (jobs.lap_time_consistency, H.LAP_TIME_CONSISTENCY_SQL),
    (jobs.results_enriched, H.RESULTS_ENRICHED_SQL),
    (jobs.orphan_references, H.ORPHAN_REFERENCES_SQL),
]


def duck(lake: str, sql: str):
    con = duckdb.connect()
    for name in HISTORICAL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(lake, name + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, scale, job, sql):
    lake = data_dir(scale)
    got = job(spark, lake)
    expected = duck(lake, sql)
    assert brute.bag(got.collect(), got.columns) == brute.bag(expected, got.columns)


def test_winner_has_position_order_one(spark):
    lake = data_dir("sf0.1")
    winners = {r["raceId"]: r["driverId"] for r in jobs.race_winners(spark, lake).collect()}
    enriched = jobs.results_enriched(spark, lake).collect()
    assert all(r["raceId"] in winners for r in enriched if r["position_order"] == 1)


def test_typing_reads_markers_and_spaces(spark):
    # Made-up raw rows: padded text, the missing marker and an unparsable number.
    raw = spark.createDataFrame(
        [("1", " 7 ", "\\N", "2", " 12 ", " 5 ", "\\N", "R", "3", "x", "10", "\\N", "\\N", "4")],
        "resultId string, raceId string, driverId string, constructorId string, number string, grid string,"
        " position string, positionText string, positionOrder string, points string, laps string,"
        " time string, milliseconds string, statusId string",
    )
    row = H.typed(raw, "results").first()
    assert row["raceId"] == 7 and row["driverId"] is None and row["grid"] == 5
    assert row["points"] is None and row["position"] is None and row["positionText"] == "R"


def test_pit_stop_duration_forms(spark):
    raw = spark.createDataFrame(
        [("1", "1", "1", "5", "14:07:02", "22.507", "22507"), ("1", "1", "2", "9", "14:20:00", "1:05.200", "65200")],
        "raceId string, driverId string, stop string, lap string, time string, duration string, milliseconds string",
    )
    rows = {r["stop"]: r for r in H.pit_stop_durations(raw).collect()}
    assert rows[1]["duration_ms"] == 22507 and rows[1]["agrees"]
    assert rows[2]["duration_ms"] == 65200 and rows[2]["agrees"]
