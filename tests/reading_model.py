"""Plain-Python reading-line parser and renderer, the brute-force reference."""

from __future__ import annotations

import math
import re

INTEGER = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")
TRIM = "".join(chr(c) for c in range(0x21))


def parse(value):
    """(id, timestamp, temperature) or the name of the first broken rule."""
    if value is None:
        return "fields"
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if value == "":
        fields = [""]
    if len(fields) < 3:
        return "fields"
    ident, ts, temp = (f.strip(TRIM) for f in fields[:3])
    if not INTEGER.fullmatch(ts) or not -2**63 <= int(ts) < 2**63:
        return "timestamp"
    if not NUMBER.fullmatch(temp):
        return "temperature"
    return ident, int(ts), float(temp)


def java_double(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    r = repr(v)
    if 1e-3 <= abs(v) < 1e7:
        return r
    sign = "-" if v < 0 else ""
    mantissa, _, exp = f"{abs(v):.17e}".partition("e")
    digits = repr(abs(v)).replace(".", "").split("e")[0].lstrip("0").rstrip("0") or "0"
    exponent = int(math.floor(math.log10(abs(v))))
    if float(f"{digits[0]}.{digits[1:] or '0'}e{exponent}") != abs(v):
        exponent += 1 if float(f"{digits[0]}.{digits[1:] or '0'}e{exponent}") < abs(v) else -1
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def render(ident, ts, temp) -> str:
    return f"SensorReading({ident},{ts},{java_double(temp)})"
