"""Column expressions that read packets: base64 text to bytes, and
little-endian numbers out of a binary column.

Spark has no built-in that reads a little-endian integer from binary, so
the readers go through the hexadecimal text of the bytes: each byte is two
hex digits, a multi-byte value is its byte pairs in reverse order, and
``conv`` turns the digits into an unsigned decimal.  A 32-bit float is
rebuilt from its sign, exponent and mantissa bits.  Everything stays a JVM
expression, so it is code-generated and filters on decoded fields can be
planned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed before base64 decoding: space, tab, line feed,
# vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Byte widths of the wire types a layout may use.
TYPE_SIZES = {"u8": 1, "i8": 1, "u16": 2, "u32": 4, "u64": 8, "f32": 4}

# Spark type of each wire type once decoded; u64 is kept as decimal text
# because it does not fit a signed 64-bit integer.
SPARK_TYPES = {
    "u8": "int",
    "i8": "int",
    "u16": "int",
    "u32": "bigint",
    "u64": "string",
    "f32": "float",
}


def strip_whitespace(text: Column) -> Column:
    """Delete ASCII white space (for example line breaks every 76 chars)."""
    return F.translate(text, ASCII_WHITESPACE, "")


# ASCII control characters that Java counts as white space (and so Spark's
# base64 decoder skips) but that are not white space in a packet text.
JAVA_ONLY_WHITESPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def base64_bytes(text: Column) -> Column:
    """Bytes of a base64 text, or null when the text is not base64.

    The text, ASCII white space removed, must be letters, digits, ``+`` and
    ``/`` followed by at most two ``=``; the padding may be missing, but a
    length that leaves one spare character is not base64.

    Spark's decoder rejects every other character except what Java counts as
    white space, so texts with non-ASCII characters or the four control
    characters Java also skips are rejected up front (a byte-length check
    and four byte searches, far cheaper than a regular expression).  The
    decoder runs first; only texts it rejects (white space after the
    padding, a partial padding) are cleaned and decoded again.
    """
    plain = F.length(text) == F.octet_length(text)
    for ch in JAVA_ONLY_WHITESPACE:
        plain = plain & ~text.contains(ch)
    fast = F.try_to_binary(text, F.lit("base64"))
    cleaned = strip_whitespace(text)
    core = F.rtrim(cleaned, F.lit("="))
    padding = F.length(cleaned) - F.length(core)
    slow = F.when(padding <= 2, F.try_to_binary(core, F.lit("base64")))
    return F.when(plain, F.coalesce(fast, slow))


def _byte_hex(hexed: Column, offset: int) -> Column:
    return F.substring(hexed, 2 * offset + 1, 2)


def _le_hex(hexed: Column, offset: int, size: int) -> Column:
    """Hex digits of ``size`` bytes at ``offset``, most significant first."""
    if size == 1:
        return _byte_hex(hexed, offset)
    return F.concat(*[_byte_hex(hexed, offset + i) for i in reversed(range(size))])


def _unsigned(hexed: Column, offset: int, size: int) -> Column:
    return F.conv(_le_hex(hexed, offset, size), 16, 10)


def f32_from_bits(bits: Column) -> Column:
    """IEEE-754 single precision value of a 32-bit pattern held in a bigint.

    Normal numbers are (mantissa + 2^23) * 2^(exponent - 150), subnormals
    mantissa * 2^-149; exponent 255 is infinity or NaN.  Every step is exact
    in double, so the final cast to float loses nothing.
    """
    sign = F.shiftright(bits, 31)
    exponent = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mantissa = bits.bitwiseAND(F.lit(0x7FFFFF))
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.lit(2.0**-149))
        .when(
            exponent == 255,
            F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .otherwise(
            (mantissa + F.lit(1 << 23)).cast("double")
            * F.pow(F.lit(2.0), (exponent - 150).cast("double"))
        )
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude).cast("float")


def read_field(hexed: Column, offset: int, wire_type: str) -> Column:
    """Read one little-endian value at a zero-based byte offset.

    ``hexed`` is ``hex(bytes)``; computing it once per row lets every field
    share it.
    """
    size = TYPE_SIZES[wire_type]
    digits = _unsigned(hexed, offset, size)
    if wire_type == "u64":
        return digits
    if wire_type == "u32":
        return digits.cast("bigint")
    if wire_type in ("u8", "u16"):
        return digits.cast("int")
    if wire_type == "i8":
        value = digits.cast("int")
        return F.when(value >= 128, value - 256).otherwise(value)
    if wire_type == "f32":
        return f32_from_bits(digits.cast("bigint"))
    raise ValueError(f"unknown wire type {wire_type!r}")


def byte_at(packet: Column, offset: int) -> Column:
    """Unsigned byte at a zero-based offset, or null past the end."""
    return F.conv(F.hex(F.substring(packet, offset + 1, 1)), 16, 10).cast("int")
