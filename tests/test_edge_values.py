"""Odd values that must not stop a job or change its result between runs.
All rows here are made up."""

import math

from pyspark.sql import functions as F

from paddock.functions.scalars import clean_text
from paddock.operators.dynamics import braking_zones
from paddock.operators.sequence import trailing_range_mean


def test_times_without_end(spark):
    times = [0.0, 0.5, 2.0, math.inf, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([("s", t, 1.0) for t in times], "session string, t double, v double")
    rows = trailing_range_mean(df, ["session"], "t", 1.0, ["v"]).collect()
    counts = sorted((str(r["t"]), r["window_rows"]) for r in rows)
    assert len(rows) == len(times)
    assert ("inf", 2) in counts and ("0.5", 2) in counts and ("2.0", 1) in counts


def test_white_space_around_markers(spark):
    df = spark.createDataFrame([("\\N\t",), ("\n a b \r",), (" \\N ",)], "v string")
    assert [r[0] for r in df.select(clean_text(F.col("v"))).collect()] == [None, "a b", None]


def test_flashback_ties_take_the_earliest_lap(spark):
    rows = [(1, 10, 0.5, 3, 40.0), (1, 10, 0.5, 2, 90.0), (1, 10, 0.5, 2, 80.0), (1, 11, 0.0, 2, 95.0)]
    df = spark.createDataFrame(
        rows, "session_uid bigint, overall_frame_id bigint, brake float, current_lap_num int, lap_distance_meters float"
    )
    for order in ("lap_distance_meters", "current_lap_num"):
        zone = braking_zones(df.orderBy(order)).collect()[0].asDict()
        assert zone["current_lap_num"] == 2 and zone["start_distance"] == 80.0
