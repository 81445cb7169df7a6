"""Table pipelines: reruns, failures and the incremental merge."""

import base64
import json
import os
import struct
import uuid

import pytest

from paddock.operators import align
from paddock.plans import incremental
from paddock.session import scratch_path
from paddock.sources.packets import read_packets, write_packets_json
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def log_files(spark):
    folder = scratch_path(spark, "pipeline-log")
    write_packets_json(spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_log.parquet")), folder)
    return folder


def test_merge_is_idempotent(spark, log_files):
    root = scratch_path(spark, "merge-test")
    batch = read_packets(spark, log_files)
    files = sorted(batch.inputFiles())
    once = incremental.merge_new_logs(spark, batch, root, files)
    rows = brute.bag(once.collect(), once.columns)
    twice = incremental.merge_new_logs(spark, batch, root, files)
    assert brute.bag(twice.collect(), twice.columns) == rows
    assert sum(rows.values()) <= align.silver_frames(batch).count()


# Packets made up for the tests below: header fields that place a frame, the
# rest zero bytes.
def packet(kind: int, frame: int) -> str:
    size = {6: 1352, 2: 1131}.get(kind, 100)
    head = struct.pack("<HBBBBBQfIIBB", 2023, 23, 1, 0, 1, kind, 77, float(frame), frame, frame, 0, 255)
    return base64.b64encode(head.ljust(size, b"\0")).decode()


def merge(spark, root, folder, name, packets):
    """Write packets to one log file (replacing it) and merge it."""
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as log:
        log.writelines(json.dumps({"string": p}) + "\n" for p in packets)
    spark.catalog.refreshByPath(path)
    silver = incremental.merge_new_logs(spark, read_packets(spark, path), root, [f"file:{path}"])
    return sorted(r["frame_id"] for r in silver.select("frame_id").collect())


def test_merge_keeps_rows_of_batches_without_new_telemetry(spark, tmp_path):
    root = scratch_path(spark, "merge-laps")
    assert merge(spark, root, tmp_path, "a", [packet(6, 1), packet(2, 1), packet(6, 2)]) == [1]
    assert merge(spark, root, tmp_path, "b", [packet(2, 2)]) == [1, 2]
    assert merge(spark, root, tmp_path, "c", [packet(6, 3), packet(2, 3)]) == [1, 2, 3]
    # Telemetry received again, with a lap packet that is new.
    assert merge(spark, root, tmp_path, "d", [packet(6, 4)]) == [1, 2, 3]
    assert merge(spark, root, tmp_path, "e", [packet(6, 4), packet(2, 4)]) == [1, 2, 3, 4]


def test_merge_of_a_file_that_grew(spark, tmp_path):
    root = scratch_path(spark, "merge-grown")
    first = [packet(6, 1), packet(2, 1)]
    assert merge(spark, root, tmp_path, "a", first) == [1]
    assert merge(spark, root, tmp_path, "b", [packet(6, 5), packet(6, 9), packet(2, 9)]) == [1, 9]
    assert merge(spark, root, tmp_path, "a", [*first, packet(2, 5)]) == [1, 5, 9]


def test_interrupted_merge_starts_over(spark, tmp_path, monkeypatch):
    root = scratch_path(spark, "merge-broken")
    write = incremental._write_batch

    def stop_before_silver(df, path, by_session=True):
        if not by_session:
            raise OSError("made up: storage went away")
        write(df, path)

    monkeypatch.setattr(incremental, "_write_batch", stop_before_silver)
    with pytest.raises(OSError):
        merge(spark, root, tmp_path, "a", [packet(6, 1), packet(2, 1)])
    monkeypatch.undo()
    assert merge(spark, root, tmp_path, "b", [packet(6, 2), packet(2, 2)]) == [2]
    assert merge(spark, root, tmp_path, "a", [packet(6, 1), packet(2, 1)]) == [1, 2]


@pytest.mark.parametrize("first", [[6], [2], [0], []], ids=["telemetry", "laps", "other", "nothing"])
def test_stream_starts_with_any_batch(spark, first):
    """Each micro-batch adds to the stores, also when it has nothing for one of them."""
    root = scratch_path(spark, "any-start")
    batches = [[packet(kind, 1) for kind in first], [packet(6, 1)] if 6 not in first else [], [packet(2, 1)] if 2 not in first else []]
    for number, packets in enumerate(batches):
        log = spark.createDataFrame([(p,) for p in packets], "string string")
        for _ in range(2):  # the second time as after a restart
            incremental.add_batch(spark, log, root, number, str(number))
    assert incremental.stored_silver(spark, root).count() == 1
