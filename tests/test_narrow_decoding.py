"""Jobs decode only the packets and fields that they use, and return the same rows."""

import os

import pytest

from paddock.operators import align, decode, features
from paddock.plans import telemetry as jobs


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns or df.columns).collect()))


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "packet_log.parquet"))


@pytest.fixture(scope="module")
def silver(log):
    return align.silver_frames(log).cache()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_header_jobs_have_no_python_stage(spark, odd_dir):
    assert "Arrow" not in plan(jobs.session_row_counts(spark, odd_dir))
    assert "Arrow" not in plan(jobs.frame_gaps(spark, odd_dir))


def test_narrow_silver_equals_full_silver(log, silver):
    columns = ["session_uid", "frame_id", "session_time", "speed", "current_lap_num", "lap_distance_meters"]
    narrow = align.silver_frames(log, fields=["speed", "current_lap_num"])
    assert rows(narrow, *columns) == rows(silver, *columns)


def test_one_session_is_found_before_decoding(log):
    every = decode.decode_telemetry(log)
    for session in every.select("session_uid").distinct().limit(3).collect():
        one = decode.decode_telemetry(log, session_uid=session[0])
        assert rows(one) == rows(every.where(every.session_uid == session[0]))
    assert decode.decode_telemetry(log, session_uid="no number").isEmpty()


def test_gold_writes_no_copy_and_keeps_its_rows(spark, odd_dir, silver):
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = sorted(os.listdir(folder))
    gold = jobs.gold_features(spark, odd_dir)
    assert rows(gold) == rows(features.lap_features(silver))
    assert rows(jobs.gold_one_lap(spark, odd_dir, 1)) == rows(gold.where("current_lap_num = 1"))
    assert sorted(os.listdir(folder)) == before


def test_timeline_of_one_session(spark, odd_dir, silver):
    expected = features.session_timeline(silver)
    assert rows(jobs.session_timeline(spark, odd_dir)) == rows(expected)
    ordered = [r["overall_session_time"] for r in jobs.session_order(spark, odd_dir).collect()]
    assert len(ordered) == expected.count() and ordered == sorted(ordered)
    counted = jobs.session_second_profile(spark, odd_dir).agg({"samples": "sum"}).first()[0]
    assert counted == len(ordered)
    assert jobs.session_timeline(spark, odd_dir, "1").isEmpty()
