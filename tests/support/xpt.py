"""Unoptimized reference writer and reader for SAS transport (XPT) files, independent of the library."""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple


class Var(NamedTuple):
    name: str
    is_text: bool
    length: int
    label: str = ""


class ParsedFile(NamedTuple):
    status: str
    member: str | None = None
    variables: Sequence[Var] = ()
    rows: Sequence[dict] = ()

    def has(self, *names: str) -> bool:
        return self.status == "ok" and set(names) <= {v.name for v in self.variables}


def _header_record(kind: str, digits: str = "0" * 30) -> bytes:
    return f"HEADER RECORD*******{kind.ljust(8)}HEADER RECORD!!!!!!!{digits}  ".encode()


def _pad_to_record_length(data: bytes) -> bytes:
    return data + b" " * (-len(data) % 80)


def encode_ibm_float(number: float | None) -> bytes:
    if number is None or math.isnan(number):
        return b"." + bytes(7)
    if number == 0:
        return bytes(8)
    fraction, exponent = abs(Fraction(number)), 64
    while fraction >= 1:
        fraction, exponent = fraction / 16, exponent + 1
    while fraction < Fraction(1, 16):
        fraction, exponent = fraction * 16, exponent - 1
    return bytes([exponent + 128 * (number < 0)]) + int(fraction * 2**56).to_bytes(7)


def decode_ibm_float(data: bytes) -> float | None:
    fraction = Fraction(int.from_bytes(data[1:]), 256 ** len(data[1:]))
    if fraction == 0 and data[:1] in b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        return None
    return float(
        (-1 if data[0] >= 128 else 1) * fraction * Fraction(16) ** (data[0] % 128 - 64)
    )


def make_xpt(
    member: str,
    variables: Sequence[Var],
    rows: Sequence[Sequence],
    descriptor_bytes: int = 140,
) -> bytes:
    """Serialize rows to an XPT file. Each value may be a string, a number, None or raw bytes."""
    timestamp = "01JAN20:00:00:00"
    parts = [
        _header_record("LIBRARY"),
        _pad_to_record_length(
            f"SAS     SAS     SASLIB  9.4     test{' ' * 28}{timestamp}{timestamp}".encode()
        ),
        _header_record("MEMBER", f"000000000000000001600000000{descriptor_bytes}"),
        _header_record("DSCRPTR"),
        _pad_to_record_length(
            f"SAS     {member:8}SASDATA 9.4     test{' ' * 28}{timestamp}{timestamp}".encode()
        ),
        _header_record("NAMESTR", f"000000{len(variables):04d}" + "0" * 20),
    ]
    descriptors, offset = b"", 0
    for var_number, v in enumerate(variables, 1):
        prefix = struct.pack(">hhhh", 2 if v.is_text else 1, 0, v.length, var_number)
        prefix += (
            v.name.encode().ljust(8) + v.label.encode().ljust(48) + bytes(8) + b" " * 8
        )
        descriptors += (prefix + struct.pack(">hhl", 0, 0, offset)).ljust(
            descriptor_bytes, b"\0"
        )
        offset += v.length

    def encode_value(v: Var, value) -> bytes:
        if not isinstance(value, bytes):
            value = (
                (value or "").encode()
                if v.is_text
                else encode_ibm_float(value)[: v.length]
            )
        return value.ljust(v.length, b" " if v.is_text else b"\0")

    body = b"".join(
        encode_value(v, value) for row in rows for v, value in zip(variables, row)
    )
    return b"".join(
        [
            *parts,
            _pad_to_record_length(descriptors),
            _header_record("OBS"),
            _pad_to_record_length(body),
        ]
    )


def make_xpt_from_rows(member: str, column_names: str, *rows: Sequence) -> bytes:
    """Build an XPT file, inferring variable types and widths from the rows."""
    variables = [
        (
            Var(
                name,
                True,
                max(len(value.encode()) for value in values) or 1,
                name.title(),
            )
            if isinstance(values[0], str)
            else Var(name, False, 8, name.title())
        )
        for name, values in zip(column_names.split(), zip(*rows), strict=True)
    ]
    return make_xpt(member, variables, rows)


def parse_xpt(data: bytes) -> ParsedFile:
    """Parse an XPT file. Rows are dictionaries keyed by uppercase variable name."""
    records = [data[i : i + 80] for i in range(0, len(data) - 79, 80)]
    if records[:1] != [_header_record("LIBRARY")]:
        return ParsedFile("not_v5")
    if sum(record[:48] == _header_record("MEMBER")[:48] for record in records) > 1:
        return ParsedFile("several_members")
    if len(data) % 80 or _header_record("OBS") not in records:
        return ParsedFile("broken")

    descriptor_bytes = int(records[3][74:78])
    variables = []
    for i in range(int(records[7][54:58])):
        type_code, _, length, _, name, label = struct.unpack_from(
            ">hhhh8s40s", data, 640 + i * descriptor_bytes
        )
        variables.append(
            Var(
                name.decode().rstrip(" "),
                type_code == 2,
                length,
                label.decode().rstrip(" "),
            )
        )
    row_width = sum(v.length for v in variables)
    remaining = data[80 * (records.index(_header_record("OBS")) + 1) :]
    raw_rows = []
    while len(remaining) >= 80 or remaining.strip(b" "):
        if len(remaining) < row_width:
            return ParsedFile("broken")
        raw_rows.append(remaining[:row_width])
        remaining = remaining[row_width:]

    rows = []
    for raw in raw_rows:
        row = {}
        for v in variables:
            value, raw = raw[: v.length], raw[v.length :]
            try:
                row[v.name] = (
                    value.decode().rstrip(" ") if v.is_text else decode_ibm_float(value)
                )
            except UnicodeDecodeError:
                return ParsedFile("bad_text")
        rows.append(row)
    return ParsedFile("ok", records[5][8:16].decode().rstrip(" "), variables, rows)
