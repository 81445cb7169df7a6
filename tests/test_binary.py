"""Byte readers: literal byte vectors, offsets, and random bytes against struct."""

import base64
import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.binary import base64_bytes
from paddock.operators import decode
from paddock.operators.layouts import HEADER, LAP, TELEMETRY_CONTIGUOUS, TELEMETRY_GAPPED, Layout
from tests import brute

METHODS = ["native", "arrow"]


def _decode_bytes(spark, payloads, layout, method):
    df = spark.createDataFrame([(base64.b64encode(p).decode(),) for p in payloads], "string string")
    out = decode.decode_records(df, "string", layout, on_error="drop", method=method, keep=[])
    return [r.asDict() for r in out.collect()]


VECTORS = [
    ("u8", bytes([0xFF]), 255),
    ("i8", bytes([0xFF]), -1),
    ("u16", bytes([0xE7, 0x07]), 2023),
    ("u32", bytes([0xFF] * 4), 4294967295),
    ("u64", bytes([0xFF] * 8), "18446744073709551615"),
    ("f32", bytes([0x00, 0x00, 0xC0, 0x3F]), 1.5),
    ("f32", bytes([0x00, 0x00, 0x48, 0xC1]), -12.5),
    ("f32", bytes([0x00, 0x00, 0x80, 0x7F]), math.inf),
]


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize("wire_type,data,expected", VECTORS)
def test_byte_vectors(spark, method, wire_type, data, expected):
    layout = Layout("one", (("v", 0, wire_type),))
    (row,) = _decode_bytes(spark, [data], layout, method)
    assert row["v"] == expected


@pytest.mark.parametrize("method", METHODS)
def test_negative_zero_and_nan(spark, method):
    layout = Layout("two", (("z", 0, "f32"), ("n", 4, "f32")))
    (row,) = _decode_bytes(spark, [bytes([0, 0, 0, 0x80, 0, 0, 0xC0, 0x7F])], layout, method)
    assert row["z"] == 0.0 and math.copysign(1.0, row["z"]) == -1.0
    assert math.isnan(row["n"])


@pytest.mark.parametrize("method", METHODS)
def test_ramp_offsets_differ_by_layout(spark, method):
    ramp = bytes(range(90))
    (gapped,) = _decode_bytes(spark, [ramp], TELEMETRY_GAPPED, method)
    (packed,) = _decode_bytes(spark, [ramp], TELEMETRY_CONTIGUOUS, method)
    assert gapped["surface_tyre_temp_4"] == 63 and packed["surface_tyre_temp_4"] == 62
    assert gapped["engine_temp"] == 17732 and packed["engine_temp"] == 17475


def test_layout_sizes():
    assert HEADER.size == 29
    assert TELEMETRY_GAPPED.size == 90
    assert TELEMETRY_CONTIGUOUS.size == 89
    assert LAP.size == 79
    assert len(HEADER.fields) == 12 and len(TELEMETRY_GAPPED.fields) == 31 and len(LAP.fields) == 29
    assert LAP.select(["sector"]).size == 79


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=90, max_size=120), min_size=1, max_size=30))
def test_random_bytes_match_struct(spark, payloads):
    layout = HEADER + TELEMETRY_GAPPED
    expected = brute.bag([brute.read(layout.fields, p) for p in payloads], layout.names)
    for method in METHODS:
        got = brute.bag(_decode_bytes(spark, payloads, layout, method), layout.names)
        assert got == expected


def test_trailing_bytes_are_ignored(spark):
    packet = bytes(range(29))
    (a,) = _decode_bytes(spark, [packet], HEADER, "native")
    (b,) = _decode_bytes(spark, [packet + b"\x99" * 40], HEADER, "native")
    assert a == b


BASE64_CASES = [
    ("QUJD", b"ABC"),
    ("QUJDRA", b"ABCD"),
    ("QUJDRA==", b"ABCD"),
    ("QUJD\nRA==\n", b"ABCD"),
    ("QU JD\r\n", b"ABC"),
    ("QQ==\n", b"A"),
    ("QQ\x0b==", b"A"),
    ("", b""),
    ("Q", None),
    ("QUJDR", None),
    ("@@@", None),
    ("QUJé", None),
    ("QUJD\u00a0", None),
    ("QUJD\u2003", None),
    ("QUJD\x1c", None),
    ("QU=JD", None),
    ("QQ===", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", BASE64_CASES)
def test_base64_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(base64_bytes(F.col("s")).alias("b")).first()["b"]
    assert (None if got is None else bytes(got)) == expected
    assert brute.packet_bytes(text) == expected


def test_struct_roundtrip_of_header_fields(spark):
    packet = struct.pack("<H5BQfLL2B", 2023, 23, 1, 18, 1, 6, 11000000000000000003, 61.5, 7, 1007, 0, 255)
    (row,) = _decode_bytes(spark, [packet], HEADER, "native")
    assert row["session_uid"] == "11000000000000000003"
    assert row["session_timestamp"] == 61.5
    assert row["packet_id"] == 6 and row["overall_frame_id"] == 1007
    assert row["secondary_player_index"] == 255
