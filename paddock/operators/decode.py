"""Packet decoding jobs: base64 packet text to typed columns.

The flow is the one a packet log needs at scale:

1. base64 text -> bytes, once per row (``with_packet_bytes``);
2. the 29-byte header with native expressions, so routing on the packet
   type (byte 6) happens before any body is decoded and has no Python stage;
3. each body by its layout, either with native expressions or with one
   vectorised Arrow function that views a whole batch of fixed-size records
   as NumPy arrays (the faster choice for wide bodies).

Malformed rows (null, not base64, shorter than their layout) either fail
the job (``on_error="fail"``, the default for pipelines), are dropped
(``"drop"``), or are set aside with a reason (``malformed_packets``).
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.binary import SPARK_TYPES, base64_bytes, byte_at, read_field
from paddock.operators.layouts import (
    BODY_SIZES,
    CAR_RECORD_SIZES,
    CARS,
    HEADER,
    LAP,
    LAP_PACKET_ID,
    TELEMETRY_LAYOUTS,
    TELEMETRY_PACKET_ID,
    Layout,
)

PACKET = "_packet"
REASON = "_reason"
PACKET_HASH = "packet_hash"

NULL_PAYLOAD = "null_payload"
NOT_BASE64 = "not_base64"
TOO_SHORT_HEADER = "too_short_header"
TOO_SHORT_BODY = "too_short_body"


def with_packet_bytes(df: DataFrame, column: str = "string") -> DataFrame:
    """Add the decoded bytes of the base64 column as ``_packet``.

    The bytes are produced by a one-row ``inline`` generator rather than a
    plain projection.  Catalyst cannot collapse a projection into a
    generator or push a filter through one, so the base64 text is decoded
    exactly once per row even when later filters and every decoded field
    read the bytes.
    """
    once = F.inline(F.array(F.struct(base64_bytes(F.col(column)).alias(PACKET))))
    return df.select("*", once)


def type_hint(text: Column) -> Column:
    """The packet type read from the base64 text alone, or null if it cannot be.

    Bytes 6 to 8 are exactly base64 characters 9 to 12, so when the first
    twelve characters are plain alphabet (no white space shifts them) byte 6
    is known without decoding the rest of the packet.
    """
    plain = F.substring(text, 1, 12).rlike("^[A-Za-z0-9+/]{12}$")
    quantum = F.try_to_binary(F.substring(text, 9, 4), F.lit("base64"))
    return F.when(plain, byte_at(quantum, 0))


def maybe_of_type(text: Column, packet_id: int) -> Column:
    """False only for rows that certainly hold another packet type."""
    return F.coalesce(type_hint(text) == F.lit(packet_id), F.lit(True))


def maybe_of_session(text: Column, packet_id: int, session_uid: str) -> Column:
    """False only for rows that certainly hold another packet type or session.

    The type and the session id are bytes 6 to 14, exactly base64 characters
    9 to 20.  Texts with white space among the first characters are kept.
    """
    if not (session_uid.isascii() and session_uid.isdigit() and int(session_uid) < 1 << 64):
        return F.lit(False)
    wanted = base64.b64encode(bytes([packet_id]) + int(session_uid).to_bytes(8, "little")).decode()
    plain = F.substring(text, 1, 20).rlike("^[A-Za-z0-9+/]{20}$")
    return F.when(plain, F.substring(text, 9, 12) == F.lit(wanted)).otherwise(F.lit(True))


def malformed_reason(text: Column, packet: Column, body_sizes: dict | None = None) -> Column:
    """Why a row cannot be decoded, or null when it can.

    The first reason that applies wins: null payload, not base64, shorter
    than the header, shorter than the body its packet type needs.
    """
    sizes = BODY_SIZES if body_sizes is None else body_sizes
    length = F.length(packet)
    packet_id = byte_at(packet, 6)
    short_body = F.lit(False)
    for pid, size in sizes.items():
        short_body = short_body | ((packet_id == pid) & (length < size))
    return (
        F.when(text.isNull(), F.lit(NULL_PAYLOAD))
        .when(packet.isNull(), F.lit(NOT_BASE64))
        .when(length < HEADER.size, F.lit(TOO_SHORT_HEADER))
        .when(short_body, F.lit(TOO_SHORT_BODY))
    )


def _guard(df: DataFrame, reason: Column, on_error: str) -> DataFrame:
    """Drop rows with a reason, or fail the job on the first such row.

    To fail, the packet bytes are passed through a second one-row generator
    that raises on a malformed row.  Every later filter reads the checked
    bytes, and Catalyst cannot push a filter through a generator, so no
    filter (say, on the packet type) can discard a malformed row before it
    is checked.
    """
    if on_error == "drop":
        return df.where(reason.isNull())
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("malformed packet: "), reason))
        checked = F.when(reason.isNotNull(), failure).otherwise(F.col(PACKET))
        others = [c for c in df.columns if c != PACKET]
        return df.select(*others, F.inline(F.array(F.struct(checked.alias(PACKET)))))
    raise ValueError("on_error must be 'fail' or 'drop'")


def _native_fields(packet: Column, layout: Layout) -> list[Column]:
    hexed = F.hex(F.substring(packet, 1, layout.size))
    return [read_field(hexed, offset, t).alias(name) for name, offset, t in layout.fields]


def _arrow_decoder(layout: Layout):
    """A vectorised decoder of fixed-size records into a struct column.

    The function is built here and closes over plain tuples only, so it is
    shipped to the Python workers by value and needs nothing from this
    package there.
    """
    fields = tuple(layout.fields)
    size = layout.size
    schema = T.StructType(
        [T.StructField(n, T._parse_datatype_string(SPARK_TYPES[t]), True) for n, _, t in fields]
    )

    def decode(records):
        import numpy as np
        import pyarrow as pa

        numpy_types = {
            "u8": ("<u1", np.int32),
            "i8": ("<i1", np.int32),
            "u16": ("<u2", np.int32),
            "u32": ("<u4", np.int64),
            "u64": ("<u8", None),
            "f32": ("<f4", np.float32),
        }
        widths = {"u8": 1, "i8": 1, "u16": 2, "u32": 4, "u64": 8, "f32": 4}
        records = records.cast(pa.binary())
        n = len(records)
        valid = records.is_valid()
        offsets = np.frombuffer(records.buffers()[1], dtype=np.int32)[
            records.offset : records.offset + n + 1
        ]
        data = records.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        lengths = np.diff(offsets)
        ok = np.asarray(valid.to_numpy(zero_copy_only=False)) & (lengths >= size)
        matrix = np.zeros((n, size), dtype=np.uint8)
        rows = np.nonzero(ok)[0]
        if len(rows):
            matrix[rows] = data[offsets[rows][:, None] + np.arange(size)]
        mask = pa.array(~ok)
        columns = []
        for _, offset, wire_type in fields:
            raw_type, out_type = numpy_types[wire_type]
            chunk = np.ascontiguousarray(matrix[:, offset : offset + widths[wire_type]])
            values = chunk.view(raw_type).reshape(n)
            if out_type is None:
                column = pa.array(values.astype(np.uint64), mask=~ok).cast(pa.string())
            else:
                column = pa.array(values.astype(out_type), mask=~ok)
            columns.append(column)
        names = [name for name, _, _ in fields]
        return pa.StructArray.from_arrays(columns, names=names, mask=mask)

    return F.arrow_udf(decode, schema).asNondeterministic()


def decode_fields(df: DataFrame, layout: Layout, method: str = "native", packet: str = PACKET) -> DataFrame:
    """Add the layout's fields as columns, reading from binary column ``packet``.

    Rows must already hold at least ``layout.size`` bytes.
    """
    if method == "native":
        return df.select("*", *_native_fields(F.col(packet), layout))
    if method == "arrow":
        decoder = _arrow_decoder(layout)
        struct = "_decoded"
        return df.withColumn(struct, decoder(F.substring(F.col(packet), 1, layout.size))).select(
            *[c for c in df.columns], *[F.col(f"{struct}.{n}").alias(n) for n in layout.names]
        )
    raise ValueError("method must be 'native' or 'arrow'")


def decode_records(
    df: DataFrame,
    column: str,
    layout: Layout,
    on_error: str = "fail",
    method: str = "native",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode a base64 column by any layout of ``(name, offset, type)``.

    A row whose text is null, is not base64 or holds fewer bytes than the
    layout needs is malformed: it fails the job or is dropped.  Trailing
    bytes are ignored.  ``keep`` lists input columns to carry along (all of
    them by default).
    """
    kept = list(df.columns) if keep is None else list(keep)
    parsed = with_packet_bytes(df, column)
    text, packet = F.col(column), F.col(PACKET)
    reason = (
        F.when(text.isNull(), F.lit(NULL_PAYLOAD))
        .when(packet.isNull(), F.lit(NOT_BASE64))
        .when(F.length(packet) < layout.size, F.lit("too_short"))
    )
    guarded = _guard(parsed, reason, on_error)
    decoded = decode_fields(guarded, layout, method)
    return decoded.select(*kept, *layout.names)


def decode_headers(
    log: DataFrame,
    column: str = "string",
    on_error: str = "drop",
    keep_payload: bool = True,
    keep_bytes: bool = False,
    body_sizes: dict | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """The 12 header fields of every decodable packet, with its payload text.

    ``keep`` names further input columns to carry after the header fields.

    With ``on_error="drop"`` rows that are null, not base64 or shorter than
    29 bytes are left out.  With ``"fail"`` the job fails on any malformed
    row of the log, including packets too short for their body.
    """
    parsed = with_packet_bytes(log, column)
    if on_error == "fail":
        reason = malformed_reason(F.col(column), F.col(PACKET), body_sizes)
    else:
        reason = malformed_reason(F.col(column), F.col(PACKET), {})
    guarded = _guard(parsed, reason, on_error)
    decoded = decode_fields(guarded, HEADER, "native")
    out = ([column] if keep_payload else []) + HEADER.names + list(keep or [])
    return decoded.select(*out, *([PACKET] if keep_bytes else []))


def packets_of_type(headers: DataFrame, packet_id: int) -> DataFrame:
    """Keep packets of one type, chosen by the byte at offset 6."""
    return headers.where(F.col("packet_id") == F.lit(packet_id))


def _packets_with_body(
    log: DataFrame, packet_id: int, size: int, column: str, on_error: str, session_uid: str | None = None
) -> DataFrame:
    """The bytes of every packet of one type that holds ``size`` bytes."""
    if on_error == "drop":
        # Skip other packet types before the full base64 decode; a strict
        # decode must still look at every row.
        log = log.where(maybe_of_type(F.col(column), packet_id))
        if session_uid is not None:
            log = log.where(maybe_of_session(F.col(column), packet_id, session_uid))
    parsed = with_packet_bytes(log, column)
    sizes = {**BODY_SIZES, packet_id: size} if on_error == "fail" else {}
    guarded = _guard(parsed, malformed_reason(F.col(column), F.col(PACKET), sizes), on_error)
    return guarded.where((byte_at(F.col(PACKET), 6) == F.lit(packet_id)) & (F.length(PACKET) >= size))


def decode_body(
    log: DataFrame,
    packet_id: int,
    layout: Layout,
    column: str = "string",
    on_error: str = "drop",
    method: str = "arrow",
    with_hash: bool = False,
    session_uid: str | None = None,
) -> DataFrame:
    """Header plus the body fields of every packet of one type.

    Packets of the type that are shorter than the layout are malformed.
    Given ``session_uid``, only packets of that session are returned, and most
    others are skipped before they are decoded.  A layout without body fields
    needs no Python stage.
    ``with_hash`` adds ``packet_hash``, the SHA-256 of the packet bytes, which
    identifies a packet whatever its capture time or host.
    """
    typed = _packets_with_body(log, packet_id, layout.size, column, on_error, session_uid)
    # One decoder reads header and body together; only the type byte is
    # read natively, for routing.
    body = decode_fields(typed, HEADER + layout, method if layout.fields else "native")
    if session_uid is not None:
        body = body.where(F.col("session_uid") == F.lit(session_uid))
    identity = [F.sha2(F.col(PACKET), 256).alias(PACKET_HASH)] if with_hash else []
    return body.select(*HEADER.names, *layout.names, *identity)


def decode_cars(
    log: DataFrame,
    packet_id: int,
    layout: Layout,
    header: list[str],
    column: str = "string",
    on_error: str = "drop",
    method: str = "arrow",
) -> DataFrame:
    """One row for each car in every packet of one type.

    ``layout`` is that of the first car; the records of the others follow in the
    same form.  Records that the packet's end cuts off and records of zero bytes
    only are no cars.  Returns the named ``header`` fields, ``car_index`` (0 to 21)
    and the fields of the layout.
    """
    size = CAR_RECORD_SIZES[packet_id]
    typed = _packets_with_body(log, packet_id, layout.size, column, on_error)
    records = F.transform(
        F.sequence(F.lit(0), F.lit(CARS - 1)),
        lambda car: F.substring(F.col(PACKET), car * size + HEADER.size + 1, F.lit(size)),
    )
    cars = typed.select(F.substring(PACKET, 1, HEADER.size).alias("_header"), F.posexplode(records).alias("car_index", "_record"))
    present = cars.where((F.length("_record") == size) & (F.col("_record") != F.lit(bytes(size))))
    # Header and record together are a packet of this car alone.
    alone = present.select("car_index", F.concat("_header", "_record").alias(PACKET))
    fields = Layout(layout.name, HEADER.select(header).fields + layout.fields)
    return decode_fields(alone, fields, method).select(*header, "car_index", *layout.names)


def decode_telemetry(
    log: DataFrame,
    layout: str | Layout = "gapped",
    column: str = "string",
    on_error: str = "drop",
    method: str = "arrow",
    with_hash: bool = False,
    fields: list[str] | None = None,
    session_uid: str | None = None,
) -> DataFrame:
    """Car telemetry packets (type 6): 12 header and 31 telemetry columns.

    ``layout`` is ``"gapped"`` (the default offsets, which skip byte 62),
    ``"contiguous"`` (the packed record) or any ``Layout``.  ``fields`` narrows
    the telemetry columns decoded, ``session_uid`` the packets.
    """
    chosen = TELEMETRY_LAYOUTS[layout] if isinstance(layout, str) else layout
    chosen = chosen if fields is None else chosen.select(fields)
    return decode_body(log, TELEMETRY_PACKET_ID, chosen, column, on_error, method, with_hash, session_uid)


def decode_laps(
    log: DataFrame,
    fields: list[str] | None = None,
    column: str = "string",
    on_error: str = "drop",
    method: str = "arrow",
    with_hash: bool = False,
    session_uid: str | None = None,
) -> DataFrame:
    """Lap state packets (type 2): 12 header and 29 lap columns.

    ``fields`` narrows the lap columns decoded (all 29 by default); the
    packet must still hold all 79 bytes of the lap record.
    """
    layout = LAP if fields is None else LAP.select(fields)
    return decode_body(log, LAP_PACKET_ID, layout, column, on_error, method, with_hash, session_uid)


def malformed_packets(log: DataFrame, column: str = "string") -> DataFrame:
    """Every log row that cannot be decoded, with the reason why.

    Reasons, first match wins: ``null_payload``, ``not_base64``,
    ``too_short_header`` (under 29 bytes), ``too_short_body`` (type 6 under
    90 bytes or type 2 under 79).  Repeats are kept.
    """
    parsed = with_packet_bytes(log, column)
    reason = malformed_reason(F.col(column), F.col(PACKET))
    others = [c for c in log.columns if c != column]
    return (
        parsed.withColumn(REASON, reason)
        .where(F.col(REASON).isNotNull())
        .select(column, *others, F.col(REASON).alias("reason"))
    )
