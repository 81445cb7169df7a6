"""Silver and gold kept current batch by batch, with packets made up for the tests."""

import base64
import struct

import pytest
from pyspark.sql import functions as F

from paddock.operators.features import lap_features, with_lap_time_label
from paddock.plans import incremental
from paddock.session import scratch_path
from tests import brute


def packet(kind: int, frame: int, session: int = 77, lap: int = 1, lap_ms: int = 0) -> str:
    """A packet with only the fields that place its frame, and the lap clock."""
    head = struct.pack("<HBBBBBQfIIBB", 2023, 23, 1, 0, 1, kind, session, float(frame), frame, frame, 0, 255)
    body = bytearray(head.ljust({6: 1352, 2: 1131}[kind], b"\0"))
    if kind == 2:
        struct.pack_into("<I", body, 33, lap_ms)
        body[60] = lap
    return base64.b64encode(bytes(body)).decode()


def frames(*places) -> list[str]:
    return [packet(kind, frame, 77, lap, ms) for frame, lap, ms in places for kind in (6, 2)]


BATCHES = {
    "a": frames((1, 1, 100), (2, 1, 200), (3, 2, 10)) + [packet(6, 9)],
    "b": frames((4, 2, 900), (5, 3, 5)) + frames((1, 1, 100)),
    "c": [packet(2, 9, lap=1, lap_ms=7000)],
}


def tables(spark, root):
    """Gold and silver as bags of rows, after checking gold against silver."""
    silver, gold = incremental.stored_silver(spark, root), incremental.stored_gold(spark, root)
    found = brute.bag(gold.collect(), gold.columns)
    assert found == brute.bag(lap_features(silver).collect(), gold.columns)
    return found, brute.bag(silver.collect(), silver.columns)


def merge(spark, root, name):
    log = spark.createDataFrame([(p,) for p in BATCHES[name]], "string string")
    return incremental.merge_batch(spark, log, root, name)


def test_gold_follows_every_batch_and_corrects_earlier_laps(spark):
    root = scratch_path(spark, "live")
    seen = []
    for number, name in enumerate(BATCHES, 1):
        assert merge(spark, root, name) == number
        assert merge(spark, root, name) is None
        seen.append(tables(spark, root))
    labels = {(r["current_lap_num"], r["time_to_predict"]) for r in incremental.stored_gold(spark, root).collect()}
    assert labels == {(1, 7.0), (2, 0.9), (3, 0.005)}
    # Another order of the same batches ends in the same tables.
    other = scratch_path(spark, "live-other")
    for name in "cba":
        merge(spark, other, name)
    assert tables(spark, other) == seen[-1]
    # Undone batches leave no trace, and can be merged again.
    assert incremental.undo_last_batch(spark, root) == 3
    assert tables(spark, root) == seen[1]
    assert merge(spark, root, "c") == 4
    assert tables(spark, root) == seen[-1]


def test_merge_that_broke_off_before_gold_is_completed(spark, monkeypatch):
    root = scratch_path(spark, "live-broken")
    merge(spark, root, "a")
    before = tables(spark, root)

    def fail(*_):
        raise OSError("made up: storage went away")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "add_gold", fail)
        with pytest.raises(OSError):
            merge(spark, root, "b")
    assert tables(spark, root) == before
    merge(spark, root, "b")
    assert sum(tables(spark, root)[0].values()) == 5


def test_many_batches_stay_few_files(spark, monkeypatch):
    """Two batches of a level are written together here, so that few are needed."""
    monkeypatch.setattr(incremental.compact_batches, "__defaults__", (2,))
    root, whole = scratch_path(spark, "live-many"), scratch_path(spark, "live-whole")
    log = [frames((n, 1 + n // 5, 10 * n)) for n in range(6)]
    for n, packets in enumerate(log):
        incremental.merge_batch(spark, spark.createDataFrame([(p,) for p in packets], "string string"), root, str(n))
        assert len(incremental.live_batches(spark, root)) <= 4
    together = spark.createDataFrame([(p,) for packets in log for p in packets], "string string")
    incremental.merge_batch(spark, together, whole, "whole")
    assert tables(spark, root) == tables(spark, whole)
    assert len(incremental.stored_silver(spark, root).inputFiles()) <= 4
    # Merged batches are still known, and the latest can still be undone.
    assert incremental.merge_batch(spark, spark.createDataFrame([(p,) for p in log[0]], "string string"), root, "0") is None
    assert incremental.undo_last_batch(spark, root) is not None
    assert incremental.stored_gold(spark, root).count() == 5


def test_merging_broadcasts_no_stored_packets(spark, monkeypatch, capsys):
    root, write = scratch_path(spark, "live-joins"), incremental._write_batch

    def explained(df, path, *args, **kwargs):
        df.explain()
        write(df, path, *args, **kwargs)

    merge(spark, root, "a")
    monkeypatch.setattr(incremental, "_write_batch", explained)
    capsys.readouterr()
    merge(spark, root, "b")
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 4 and "Broadcast" not in plans


def test_nothing_to_undo(spark):
    assert incremental.undo_last_batch(spark, scratch_path(spark, "live-empty")) is None


def test_second_round_adds_nothing(spark):
    rows = [(p, month) for name, month in (("a", "2026-03-31 23:59:59"), ("b", "2026-04-01 00:00:00"), ("c", "2026-06-01 00:00:00")) for p in BATCHES[name]]
    log = spark.createDataFrame(rows, "string string, received_at string").withColumn("received_at", F.to_timestamp("received_at"))
    report = incremental.merge_replay_report(spark, log, scratch_path(spark, "replay")).orderBy("round", "batch")
    assert [tuple(r) for r in report.collect()] == [
        (1, "2026-03", 7, 3, 3), (1, "2026-04", 6, 2, 5), (1, "2026-06", 1, 1, 6),
        (2, "2026-03", 7, 0, 6), (2, "2026-04", 6, 0, 6), (2, "2026-06", 1, 0, 6),
    ]


def test_hot_lap_is_spread_over_tasks(spark):
    """One lap with nearly all rows; with adaptive execution off, each key stays in one task."""
    lap = F.when(F.col("id") < 5, F.lit(2)).otherwise(F.lit(1))
    silver = spark.range(20_000).select(
        F.lit("s").alias("session_uid"), lap.alias("current_lap_num"), F.col("id").alias("frame_id"),
        F.col("id").alias("current_lap_time_in_ms"),
    )
    options = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    earlier = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        labelled = with_lap_time_label(silver).withColumn("task", F.spark_partition_id())
        sizes = labelled.where("current_lap_num = 1").groupBy("task").count().collect()
        assert len(sizes) >= 4 and max(r["count"] for r in sizes) < 10_000
        assert set(labelled.columns) == {*silver.columns, "time_to_predict", "task"}
        assert labelled.groupBy("current_lap_num", "time_to_predict").count().orderBy("current_lap_num").collect() == [
            (1, 19.999, 19_995), (2, 0.004, 5)
        ]
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)
