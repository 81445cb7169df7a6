"""Tables that are replaced in one step, published views, and the historical lake."""

import json
import os
import uuid

import duckdb
import pytest

from paddock.operators import align, features
from paddock.plans import telemetry, views
from paddock.plans.tables import packet_log


def test_step_views_answer_sql_until_released(spark, small_dir):
    report = {r["view_name"]: (r["row_count"], r["sessions"]) for r in views.lake_step_views(spark, small_dir).collect()}
    log = packet_log(spark, small_dir)
    assert report["packet_log"] == (log.count(), None)
    for name in ("packet_headers", "telemetry_decode", "lap_decode", "silver_frames", "lap_progress", "session_timeline"):
        query = getattr(telemetry, name)(spark, small_dir)
        view = spark.table(name)
        assert set(view.columns) >= set(query.columns) - {"frame_id"} and view.exceptAll(query.select(*view.columns)).isEmpty()
        sessions = query.select("session_uid").distinct().count()
        assert report[name] == (query.count(), sessions)
    assert spark.sql("SELECT count(*) FROM silver_frames JOIN packet_headers USING (session_uid, frame_id)").first()[0] > 0
    files = [f.removeprefix("file://") for f in spark.table("silver_frames").inputFiles()]
    assert files and all(map(os.path.exists, files))
    views.release_step_views()
    assert not any(map(os.path.exists, files))
    assert not {"silver_frames", "packet_log"} & {t.name for t in spark.catalog.listTables()}


def test_views_of_an_empty_log(spark):
    with views.StepViews(spark, spark.createDataFrame([], "string string")) as steps:
        assert {tuple(r) for r in steps.report().collect()} == {(name, 0, None if name == "packet_log" else 0) for name in steps.steps}
    steps.release()


# Entries whose race, driver, team and status are known, from the raw tables.
RACE_ENTRIES_SQL = r"""
WITH good_races AS (SELECT * FROM races WHERE circuitId IN (SELECT circuitId FROM circuits)),
good_results AS (
    SELECT * FROM results WHERE raceId IN (SELECT raceId FROM good_races) AND driverId IN (SELECT driverId FROM drivers)
    AND constructorId IN (SELECT constructorId FROM constructors) AND statusId IN (SELECT statusId FROM race_status)
), laps AS (
    SELECT raceId, driverId, count(*) AS n, min(milliseconds::int) AS best
    FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL
), stops AS (
    SELECT raceId, driverId, count(*) AS n, sum(milliseconds::int) AS total
    FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL
)
SELECT resultId, raceId, driverId, constructorId, circuitId, year::int, grid::int, positionOrder::int, points::double,
    coalesce(laps.n, 0), best, coalesce(stops.n, 0), coalesce(total, 0)::bigint
FROM good_results JOIN good_races USING (raceId) LEFT JOIN laps USING (raceId, driverId) LEFT JOIN stops USING (raceId, driverId)
"""
