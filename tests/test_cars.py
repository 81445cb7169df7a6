"""All cars of the given packet logs, and made-up packets, against plain Python."""

import base64
import os
import struct
from collections import Counter, defaultdict

import pytest

from paddock.operators import cars
from paddock.operators.layouts import HEADER, LAP
from paddock.plans import telemetry as jobs
from tests import brute
from tests.conftest import read_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


@pytest.fixture(scope="module")
def packets(lake):
    texts = [r["string"] for r in read_rows(os.path.join(lake, "packet_log.parquet"), ["string"])]
    return [data for data in map(brute.packet_bytes, texts) if data is not None and len(data) >= 29]


@pytest.fixture(scope="module")
def records(packets):
    return list(py_records(packets))


def py_records(packets):
    for data in packets:
        if data[6] != 2 or len(data) < 79:
            continue
        for car in range(22):
            record = data[29 + 50 * car : 79 + 50 * car]
            if len(record) == 50 and any(record):
                yield car, brute.read(HEADER.fields, data) | brute.read(LAP.fields, data[:29] + record)


def py_chart(records):
    laps = defaultdict(list)
    for car, r in records:
        laps[r["session_uid"], car, r["current_lap_num"]].append(r)
    chart = {}
    for (session, car, lap), rows in laps.items():
        last = max(rows, key=lambda r: (r["overall_frame_id"], r["current_lap_time_in_ms"], -r["car_position"], -r["delta_to_race_leader_ms"]))
        times = Counter(r["last_lap_time"] for r in laps.get((session, car, lap + 1), []) if r["last_lap_time"] > 0)
        chart[session, car, lap] = (
            last["car_position"], last["delta_to_race_leader_ms"],
            min(times, key=lambda t: (-times[t], t)) if times else None,
            any(r["player_car_index"] == car for r in rows),
        )
    return chart


def chart_of(rows):
    return {(r["session_uid"], r["car_index"], r["lap"]): (r["car_position"], r["gap_to_leader_ms"], r["lap_time_ms"], r["is_player"]) for r in rows}


def test_lap_chart_of_all_cars(spark, lake, records):
    rows = jobs.race_lap_chart(spark, lake).collect()
    assert chart_of(rows) == py_chart(records) and len(rows) == len(chart_of(rows))
    first = {(r["session_uid"], r["lap"]): r["lap_time_ms"] for r in rows if r["car_index"] == 0 and r["lap_time_ms"]}
    official = {(r["session_uid"], r["lap"]): r["lap_time_ms"] for r in jobs.completed_lap_times(spark, lake).collect()}
    assert first == {key: time for key, time in official.items() if key in first}


def test_delta_trace(spark, lake, records):
    entries = {}
    for car, r in records:
        if 0 <= r["lap_distance_meters"] < float("inf"):
            key = r["session_uid"], car, r["current_lap_num"], int(r["lap_distance_meters"] // 100)
            entries[key] = min(entries.get(key, 1 << 40), r["current_lap_time_in_ms"])
    fastest = {}
    for (session, _, _, segment), entry in entries.items():
        fastest[session, segment] = min(fastest.get((session, segment), 1 << 40), entry)
    wanted = {(*key, entry, entry - fastest[key[0], key[3]]) for key, entry in entries.items()}
    rows = [tuple(r) for r in jobs.lap_delta_trace(spark, lake).collect()]
    assert set(rows) == wanted and len(rows) == len(wanted)


def test_layout_check(spark, lake, packets):
    counts = defaultdict(lambda: [0, 0, 0])
    for data in packets:
        if data[6] == 6 and len(data) >= 90:
            count = counts[struct.unpack_from("<H", data)[0], data[3], data[4]]
            count[0] += 1
            for which, start in ((1, 70), (2, 69)):
                count[which] += all(10 <= p <= 50 for p in struct.unpack_from("<4f", data, start))
    wanted = set()
    for version, (total, gapped, packed) in counts.items():
        wanted |= {(*version, "gapped", total, gapped, gapped > packed), (*version, "contiguous", total, packed, packed > gapped)}
    assert {tuple(r) for r in jobs.telemetry_layout_check(spark, lake).collect()} == wanted


# A packet made up for the test: two cars on a first lap, one of them cut off.
def test_cut_records_and_ties_on_made_up_packets(spark):
    def packet(frame, records):
        head = struct.pack("<HBBBBBQfIIBB", 2023, 23, 1, 0, 1, 2, 5, 0.0, frame, frame, 1, 255)
        return head + b"".join(records)

    def record(last, now, gap, place, lap):
        data = bytearray(50)
        struct.pack_into("<II", data, 0, last, now)
        struct.pack_into("<H", data, 16, gap)
        data[30], data[31] = place, lap
        return bytes(data)

    empty = bytes(50)
    packets = [
        packet(1, [record(0, 10, 7, 2, 1), record(0, 12, 0, 1, 1), record(0, 1, 1, 3, 1)[:-1]]),
        packet(1, [record(0, 10, 5, 2, 1), record(0, 12, 0, 1, 1)]),
        packet(2, [empty, record(900, 3, 0, 1, 2)]),
        packet(3, [empty, record(800, 4, 0, 1, 2)]),
        packet(4, [empty, record(800, 4, 0, 1, 4)]),
    ]
    texts = [(base64.b64encode(p).decode(),) for p in packets] + [(None,), ("",), ("not a packet",)]
    found = chart_of(cars.race_lap_chart(spark.createDataFrame(texts, "string string")).collect())
    assert found == py_chart(py_records(packets)) == {
        ("5", 0, 1): (2, 5, None, False), ("5", 1, 1): (1, 0, 800, True), ("5", 1, 2): (1, 0, None, True), ("5", 1, 4): (1, 0, None, True)
    }
    assert cars.race_lap_chart(spark.createDataFrame([], "string string")).isEmpty()
