"""Profiles, rule checks and the lap-time model."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from paddock.plans import history as history_jobs
from paddock.plans import telemetry as jobs
from paddock.plans.tables import HISTORICAL_TABLES
from tests.conftest import data_dir

MISSING = "\\N"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request):
    return data_dir(request.param)


def _rows(lake, table):
    return pq.read_table(os.path.join(lake, f"{table}.parquet")).to_pylist()


def test_profile_matches_python(spark, lake):
    got = {(r["table_name"], r["column_name"]): r for r in history_jobs.table_profile(spark, lake).collect()}
    for table in HISTORICAL_TABLES:
        rows = _rows(lake, table)
        for column in rows[0]:
            values = [None if r[column] is None else str(r[column]) for r in rows]
            present = [v for v in values if v is not None and v != MISSING]
            g = got[(table, column)]
            assert g["rows"] == len(rows)
            assert g["nulls"] == len(values) - len(present)
            assert g["distinct_values"] == len(set(present))
            assert g["min_value"] == (min(present) if present else None)
            assert g["max_value"] == (max(present) if present else None)


def _clean(v):
    if v is None:
        return None
    t = str(v).strip(" ")
    return None if t == MISSING else t


def test_quality_report_counts(spark, lake):
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"]
           for r in history_jobs.historical_quality_report(spark, lake).collect()}
    keys = {"lap_times": ["raceId", "driverId", "lap"], "pit_stops": ["raceId", "driverId", "stop"]}
    for table in HISTORICAL_TABLES:
        rows = _rows(lake, table)
        for column in rows[0]:
            assert got[(table, column, "not_null")] == sum(_clean(r[column]) is None for r in rows)
        key = keys.get(table, [next(iter(rows[0]))])
        seen = defaultdict(int)
        for r in rows:
            seen[tuple(_clean(r[k]) for k in key)] += 1
        assert got[(table, "+".join(key), "unique")] == sum(n - 1 for n in seen.values())
    ids = {r["raceId"] for r in _rows(lake, "races")}
    results = _rows(lake, "results")
    assert got[("results", "raceId", "foreign_key")] == sum(r["raceId"] not in ids for r in results)
    drivers = {r["driverId"] for r in _rows(lake, "drivers")}
    assert got[("results", "driverId", "foreign_key")] == sum(r["driverId"] not in drivers for r in results)


def test_silver_quality_report_rules(spark, lake):
    report = {(r["rule"], r["column_name"]): r["violations"] for r in jobs.silver_quality_report(spark, lake).collect()}
    silver = jobs.silver_frames(spark, lake).collect()
    assert report[("range", "speed")] == sum(not (0 <= r["speed"] <= 400) for r in silver)
    assert report[("range", "gear")] == sum(not (-1 <= r["gear"] <= 8) for r in silver)
    finite_ok = [
        r["lap_distance_meters"] is not None
        and math.isfinite(r["lap_distance_meters"]) and r["lap_distance_meters"] >= 0
        for r in silver
    ]
    assert report[("range", "lap_distance_meters")] == finite_ok.count(False)
    keys = defaultdict(int)
    for r in silver:
        keys[(r["session_uid"], r["frame_id"])] += 1
    assert report[("unique_key", "session_uid+frame_id")] == sum(n - 1 for n in keys.values())
    assert all(report[("not_null", c)] == 0 for c in ("session_uid", "frame_id", "speed"))


def test_lap_time_model_beats_the_mean(spark):
    lake = data_dir("sf0.1")
    gold = jobs.gold_features(spark, lake).collect()
    train = [r for r in gold if int(r["session_uid"][-1]) % 2 == 0]
    test = {(r["session_uid"], r["current_lap_num"], r["current_lap_time_in_sec"]): r["time_to_predict"]
            for r in gold if int(r["session_uid"][-1]) % 2 == 1}
    mean = sum(r["time_to_predict"] for r in train) / len(train)
    predictions = jobs.lap_time_regression(spark, lake).collect()
    assert len(predictions) == sum(1 for r in gold if int(r["session_uid"][-1]) % 2 == 1)
    errors = [(p["prediction"] - test[(p["session_uid"], p["current_lap_num"], p["current_lap_time_in_sec"])]) ** 2
              for p in predictions]
    baseline = [(mean - test[(p["session_uid"], p["current_lap_num"], p["current_lap_time_in_sec"])]) ** 2
                for p in predictions]
    assert math.sqrt(sum(errors) / len(errors)) < math.sqrt(sum(baseline) / len(baseline))


def test_style_clusters_cover_every_lap(spark):
    lake = data_dir("sf0.1")
    clusters = jobs.lap_style_clusters(spark, lake).collect()
    laps = jobs.lap_summary(spark, lake).count()
    assert len(clusters) == laps
    assert {r["style"] for r in clusters} <= set(range(4))


def test_check_quality_rules(spark):
    # Made-up rows with one null, one out-of-range value, one NaN, one
    # repeated key and one orphan reference.
    df = spark.createDataFrame(
        [(1, 5.0, "a"), (2, None, "b"), (2, 12.0, "z"), (3, float("nan"), "a")], "id int, v double, ref string"
    )
    other = spark.createDataFrame([("a",), ("b",)], "ref string")
    from paddock.operators.quality import check_quality

    rules = [("not_null", "v"), ("range", "v", 0, 10), ("unique", ["id"]), ("foreign_key", "ref", other, "ref")]
    got = {(r["column_name"], r["rule"]): r["violations"] for r in check_quality(df, rules, "t").collect()}
    assert got == {("v", "not_null"): 1, ("v", "range"): 2, ("id", "unique"): 1, ("ref", "foreign_key"): 1}


def test_model_metrics_row(spark):
    (row,) = jobs.lap_time_model_metrics(spark, data_dir("sf0.1")).collect()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert row["model_rmse"] < row["mean_rmse"] and row["ratio"] < 1
