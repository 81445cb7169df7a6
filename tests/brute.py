"""Plain-Python versions of the packet jobs, written directly from their
definitions, to check the Spark jobs against on small inputs."""

from __future__ import annotations

import base64
import binascii
import math
import re
import struct
from collections import Counter, defaultdict

ALPHABET = re.compile(r"[A-Za-z0-9+/]*={0,2}")
FORMATS = {"u8": "<B", "i8": "<b", "u16": "<H", "u32": "<I", "u64": "<Q", "f32": "<f"}


def packet_bytes(text):
    """Bytes of a base64 text, or None when it is not base64."""
    if text is None:
        return None
    cleaned = re.sub(r"[ \t\n\x0b\x0c\r]", "", text)
    if not ALPHABET.fullmatch(cleaned):
        return None
    core = cleaned.rstrip("=")
    if len(core) % 4 == 1:
        return None
    try:
        return base64.b64decode(core + "=" * (-len(core) % 4))
    except binascii.Error:
        return None


def read(layout_fields, data):
    out = {}
    for name, offset, wire_type in layout_fields:
        value = struct.unpack_from(FORMATS[wire_type], data, offset)[0]
        out[name] = str(value) if wire_type == "u64" else value
    return out


def reason(text, header_size=29, body_sizes=None):
    sizes = {6: 90, 2: 79} if body_sizes is None else body_sizes
    if text is None:
        return "null_payload"
    data = packet_bytes(text)
    if data is None:
        return "not_base64"
    if len(data) < header_size:
        return "too_short_header"
    if data[6] in sizes and len(data) < sizes[data[6]]:
        return "too_short_body"
    return None


def decode(texts, packet_id, layout_fields, size, header_fields):
    rows = []
    for text in texts:
        data = packet_bytes(text)
        if data is None or len(data) < 29 or data[6] != packet_id or len(data) < size:
            continue
        row = read(header_fields, data)
        row.update(read(layout_fields, data))
        rows.append(row)
    return rows


def session_time(seconds):
    if seconds is None or math.isnan(seconds) or math.isinf(seconds) or seconds < 0:
        return None
    s = int(math.floor(seconds)) % 86400
    return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}:000"


def clock(ms):
    ms = int(ms) % 86_400_000
    return f"{ms // 3_600_000:02d}:{ms // 60_000 % 60:02d}:{ms // 1000 % 60:02d}.{ms % 1000:03d}"


def session_clock(seconds):
    value = float(seconds) * 1000.0
    if math.isnan(value) or math.isinf(value) or value < 0:
        return None
    return clock(int(math.floor(value)) % 86_400_000)


def silver(telemetry, laps, lap_fields):
    by_key = defaultdict(list)
    for lap in laps:
        d = lap["lap_distance_meters"]
        if d is None or not (math.isnan(d) or d >= 0):
            continue
        by_key[(lap["session_uid"], lap["frame_id"])].append(lap)
    out = []
    for t in telemetry:
        for lap in by_key.get((t["session_uid"], t["frame_id"]), []):
            row = dict(t)
            row["session_time"] = session_time(t["session_timestamp"])
            for f in lap_fields:
                row[f] = lap[f]
            out.append(row)
    return out


def gold(silver_rows, track=5793):
    label = defaultdict(int)
    for r in silver_rows:
        key = (r["session_uid"], r["current_lap_num"])
        label[key] = max(label[key], r["current_lap_time_in_ms"])
    out = []
    for r in silver_rows:
        out.append(
            {
                "session_uid": r["session_uid"],
                "current_lap_num": r["current_lap_num"],
                "speed": r["speed"],
                "throttle": float(r["throttle"]) * 100,
                "steer": r["steer"],
                "brake": float(r["brake"]) * 100,
                "gear": r["gear"],
                "rpm": r["rpm"],
                "drs": r["drs"],
                "rev_light_percentage": r["rev_light_percentage"],
                "engine_temp": r["engine_temp"],
                "current_lap_time_in_sec": r["current_lap_time_in_ms"] / 1000.0,
                "lap_distance_meters": r["lap_distance_meters"],
                "percentage_completed": (float(r["lap_distance_meters"]) / track) * 100,
                "lap_time": clock(r["current_lap_time_in_ms"]),
                "time_to_predict": label[(r["session_uid"], r["current_lap_num"])] / 1000.0,
            }
        )
    return out


def norm(value):
    """A hashable, NaN-safe form of a value for multiset comparison."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def bag(rows, columns=None):
    """Rows (dicts or Spark rows) as a multiset of normalised tuples."""
    out = Counter()
    for r in rows:
        d = r if isinstance(r, dict) else r.asDict()
        cols = columns or list(d)
        out[tuple(norm(d[c]) for c in cols)] += 1
    return out
