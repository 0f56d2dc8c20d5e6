"""A minimal SAS XPORT (version 5) writer, used only to build test files.

Layout per the public SAS transport format description: 80-byte header
records, one 140-byte descriptor per variable, then fixed-width observations
with numbers as 8-byte IBM hexadecimal floats and text padded with blanks.
"""

from __future__ import annotations

import math
import struct

_STAMP = b"01JAN16:00:00:00"


def _rec(text: bytes) -> bytes:
    return text.ljust(80, b" ")[:80]


def _header(kind: bytes, tail: bytes = b"0" * 30) -> bytes:
    return _rec(b"HEADER RECORD*******" + kind.ljust(8, b" ") + b"HEADER RECORD!!!!!!!" + tail)


def ibm_float(x: float | None) -> bytes:
    """An IEEE double as an 8-byte IBM hexadecimal float; None and NaN are SAS missing."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return b"." + b"\x00" * 7
    if x == 0:
        return b"\x00" * 8
    sign = 0x80 if x < 0 else 0
    m, e = math.frexp(abs(x))  # abs(x) = m * 2**e, 0.5 <= m < 1
    # Base-16 exponent: shift the binary exponent up to a multiple of 4.
    shift = (4 - e % 4) % 4
    e16 = (e + shift) // 4
    frac = int(round(m * 2 ** (56 - shift)))
    if frac >= 1 << 56:
        frac >>= 4
        e16 += 1
    return bytes([sign | (e16 + 64)]) + frac.to_bytes(7, "big")


def write_xport(path: str, columns: list[tuple[str, str, int]], rows: list[tuple]) -> None:
    """``columns``: (name, 'num' or 'char', width); ``rows``: tuples of values."""
    out = bytearray()
    out += _header(b"LIBRARY")
    out += _rec(b"SAS     SAS     SASLIB  9.1     LINUX   " + b" " * 24 + _STAMP)
    out += _rec(_STAMP)
    out += _rec(b"HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140")
    out += _header(b"DSCRPTR")
    out += _rec(b"SAS     " + b"ARRIVALS" + b"SASDATA 9.1     LINUX   " + b" " * 24 + _STAMP)
    out += _rec(_STAMP + b" " * 16 + b" " * 40 + b" " * 8)
    out += _rec(b"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000" + b"%04d" % len(columns) + b"0" * 20)
    names = bytearray()
    pos = 0
    for i, (name, kind, width) in enumerate(columns, start=1):
        ntype = 1 if kind == "num" else 2
        names += struct.pack(">hhhh", ntype, 0, width, i)
        names += name.encode().ljust(8, b" ")[:8]
        names += b" " * 40 + b" " * 8
        names += struct.pack(">hhh", 0, 0, 0) + b"  " + b" " * 8 + struct.pack(">hh", 0, 0)
        names += struct.pack(">i", pos) + b"\x00" * 52
        pos += width
    names += b" " * ((80 - len(names) % 80) % 80)
    out += names
    out += _header(b"OBS")
    data = bytearray()
    for row in rows:
        for (name, kind, width), v in zip(columns, row):
            if kind == "num":
                data += ibm_float(v)
            else:
                data += (v or "").encode("latin-1").ljust(width, b" ")[:width]
    data += b" " * ((80 - len(data) % 80) % 80)
    out += data
    with open(path, "wb") as fh:
        fh.write(bytes(out))
