"""Packet layouts as data.

A layout is an ordered list of ``(name, offset, wire type)`` with zero-based
byte offsets from the start of the packet; values are little-endian.  Any
new packet type is decoded by writing its layout and passing it to
``decode_records``.
"""

from __future__ import annotations

from dataclasses import dataclass

from paddock.functions.binary import SPARK_TYPES, TYPE_SIZES


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[tuple[str, int, str], ...]
    min_size: int = 0

    def __post_init__(self):
        for field, offset, wire_type in self.fields:
            if wire_type not in TYPE_SIZES:
                raise ValueError(f"{field}: unknown wire type {wire_type!r}")
            if offset < 0:
                raise ValueError(f"{field}: negative offset")

    @property
    def size(self) -> int:
        """Bytes a packet needs so that every field can be read."""
        end = max((offset + TYPE_SIZES[t] for _, offset, t in self.fields), default=0)
        return max(end, self.min_size)

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    def ddl(self) -> str:
        return ", ".join(f"{n} {SPARK_TYPES[t]}" for n, _, t in self.fields)

    def select(self, names) -> "Layout":
        """A narrower layout with only the named fields, in layout order.

        It still requires as many bytes as the full layout, so narrowing the
        fields read never changes which packets count as complete.
        """
        wanted = set(names)
        missing = wanted - set(self.names)
        if missing:
            raise KeyError(f"not in layout {self.name}: {sorted(missing)}")
        kept = tuple(f for f in self.fields if f[0] in wanted)
        return Layout(self.name, kept, self.size)

    def __add__(self, other: "Layout") -> "Layout":
        return Layout(
            f"{self.name}+{other.name}", self.fields + other.fields, max(self.min_size, other.min_size)
        )


def _wheels(prefix: str, offsets, wire_type: str):
    return tuple((f"{prefix}_{i + 1}", o, wire_type) for i, o in enumerate(offsets))


# Packet header, 29 bytes, shared by every packet type (game format 2023).
HEADER = Layout(
    "header",
    (
        ("packet_format", 0, "u16"),
        ("game_year", 2, "u8"),
        ("game_major_version", 3, "u8"),
        ("game_minor_version", 4, "u8"),
        ("packet_version", 5, "u8"),
        ("packet_id", 6, "u8"),
        ("session_uid", 7, "u64"),
        ("session_timestamp", 15, "f32"),
        ("frame_id", 19, "u32"),
        ("overall_frame_id", 23, "u32"),
        ("player_car_index", 27, "u8"),
        ("secondary_player_index", 28, "u8"),
    ),
)

# Car telemetry (packet type 6), the record of the car at byte 29: the
# default layout, whose offsets the stored silver and gold tables use.  It
# skips byte 62, so the fourth surface tyre temperature and everything after
# it sit one byte later than in the packed 60-byte record.  A packet needs
# 90 bytes.
TELEMETRY_GAPPED = Layout(
    "telemetry_gapped",
    (
        ("speed", 29, "u16"),
        ("throttle", 31, "f32"),
        ("steer", 35, "f32"),
        ("brake", 39, "f32"),
        ("clutch", 43, "u8"),
        ("gear", 44, "i8"),
        ("rpm", 45, "u16"),
        ("drs", 47, "u8"),
        ("rev_light_percentage", 48, "u8"),
        ("rev_light_bit_value", 49, "u16"),
    )
    + _wheels("brake_temp", (51, 53, 55, 57), "u16")
    + _wheels("surface_tyre_temp", (59, 60, 61, 63), "u8")
    + _wheels("inner_tyre_temp", (64, 65, 66, 67), "u8")
    + (("engine_temp", 68, "u16"),)
    + _wheels("tyre_pressure", (70, 74, 78, 82), "f32")
    + _wheels("surface_wheel", (86, 87, 88, 89), "u8"),
)

# Car telemetry with the packed 60-byte record as the game writes it: the
# same fields with no skipped byte, so a packet needs 89 bytes.
TELEMETRY_CONTIGUOUS = Layout(
    "telemetry_contiguous",
    TELEMETRY_GAPPED.fields[:17]
    + (("surface_tyre_temp_4", 62, "u8"),)
    + _wheels("inner_tyre_temp", (63, 64, 65, 66), "u8")
    + (("engine_temp", 67, "u16"),)
    + _wheels("tyre_pressure", (69, 73, 77, 81), "f32")
    + _wheels("surface_wheel", (85, 86, 87, 88), "u8"),
)

# Lap state (packet type 2), the record of the car at byte 29; 79 bytes.
LAP = Layout(
    "lap",
    (
        ("last_lap_time", 29, "u32"),
        ("current_lap_time_in_ms", 33, "u32"),
        ("sector_one_time_ms", 37, "u16"),
        ("sector_one_time_sc", 39, "u8"),
        ("sector_two_time_ms", 40, "u16"),
        ("sector_two_time_sc", 42, "u8"),
        ("delta_to_front_car_in_ms", 43, "u16"),
        ("delta_to_race_leader_ms", 45, "u16"),
        ("lap_distance_meters", 47, "f32"),
        ("total_distance", 51, "f32"),
        ("safety_car_delta", 55, "f32"),
        ("car_position", 59, "u8"),
        ("current_lap_num", 60, "u8"),
        ("pit_status", 61, "u8"),
        ("num_pit_stops", 62, "u8"),
        ("sector", 63, "u8"),
        ("invalid_lap", 64, "u8"),
        ("penalties", 65, "u8"),
        ("total_warnings", 66, "u8"),
        ("corner_cutting_warnings", 67, "u8"),
        ("num_drive_through", 68, "u8"),
        ("stop_go_pens", 69, "u8"),
        ("grid_position", 70, "u8"),
        ("driver_status", 71, "u8"),
        ("results_status", 72, "u8"),
        ("pit_lane_timer_active", 73, "u8"),
        ("pit_lane_time_in_ms", 74, "u16"),
        ("pit_lane_stop_in_ms", 76, "u16"),
        ("pit_stop_should_serve_penalty", 78, "u8"),
    ),
)

# The ten lap columns that silver keeps.
SILVER_LAP_FIELDS = (
    "last_lap_time",
    "current_lap_time_in_ms",
    "sector_one_time_ms",
    "sector_one_time_sc",
    "sector_two_time_ms",
    "sector_two_time_sc",
    "lap_distance_meters",
    "total_distance",
    "current_lap_num",
    "sector",
)

TELEMETRY_PACKET_ID = 6
LAP_PACKET_ID = 2

TELEMETRY_LAYOUTS = {"gapped": TELEMETRY_GAPPED, "contiguous": TELEMETRY_CONTIGUOUS}

# Smallest packet each type needs before its body can be decoded; used to
# classify malformed rows of a log.
BODY_SIZES = {TELEMETRY_PACKET_ID: TELEMETRY_GAPPED.size, LAP_PACKET_ID: LAP.size}

# Body packets hold a record for each of 22 cars, one after another from the end of
# the header.  The layouts above read the first.
CARS = 22
CAR_RECORD_SIZES = {TELEMETRY_PACKET_ID: 60, LAP_PACKET_ID: 50}

# The tyre pressures as either telemetry layout reads them, in one.
BOTH_PRESSURES = Layout(
    "both_pressures",
    _wheels("gapped", (70, 74, 78, 82), "f32") + _wheels("contiguous", (69, 73, 77, 81), "f32"),
    TELEMETRY_GAPPED.size,
)
