"""Results do not depend on the session time zone or ANSI mode."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.clocks import clock, session_clock, session_time
from paddock.plans import history as history_jobs
from paddock.plans import telemetry as jobs
from tests import brute
from tests.conftest import data_dir

SETTINGS = [("UTC", "true"), ("America/Los_Angeles", "false"), ("Asia/Kolkata", "true")]


@pytest.fixture
def settings(spark):
    old = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old[0])
    spark.conf.set("spark.sql.ansi.enabled", old[1])


def _results(spark, lake):
    out = {}
    for name, job in (
        ("gold", jobs.gold_features),
        ("timeline", jobs.session_timeline),
        ("load", jobs.listener_load_per_minute),
        ("winners", history_jobs.race_winners),
    ):
        df = job(spark, lake)
        out[name] = brute.bag(df.collect(), df.columns)
    return out


def test_same_results_in_any_zone_and_mode(settings):
    lake = data_dir("sf0.001")
    seen = []
    for zone, ansi in SETTINGS:
        settings.conf.set("spark.sql.session.timeZone", zone)
        settings.conf.set("spark.sql.ansi.enabled", ansi)
        seen.append(_results(settings, lake))
    assert all(s == seen[0] for s in seen[1:])


@pytest.mark.parametrize("zone,ansi", SETTINGS)
def test_clock_edge_cases(settings, zone, ansi):
    settings.conf.set("spark.sql.session.timeZone", zone)
    settings.conf.set("spark.sql.ansi.enabled", ansi)
    df = settings.createDataFrame(
        [(61.5, 1001), (0.0, 83456), (-1.0, 86400001), (float("nan"), 0), (float("inf"), 59999)],
        "t float, ms bigint",
    )
    rows = df.select(
        session_time(F.col("t")).alias("a"), session_clock(F.col("t")).alias("b"), clock(F.col("ms")).alias("c")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("00:01:01:000", "00:01:01.500", "00:00:01.001"),
        ("00:00:00:000", "00:00:00.000", "00:01:23.456"),
        (None, None, "00:00:00.001"),
        (None, None, "00:00:00.000"),
        (None, None, "00:00:59.999"),
    ]
