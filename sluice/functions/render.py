"""Text forms of records, as the reading and word jobs print and publish them.

A double prints in the JVM's ``Double.toString`` form: the shortest decimal
that reads back to the same value, at least one fractional digit, scientific
notation below 10^-3 and from 10^7 (``35.0``, ``1.0E7``, ``NaN``, ``-0.0``).
Spark's string cast produces that form but for some numbers of 16 digits or more, for
which older JVMs overlook a shorter one; rendering stays a JVM-side expression inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(col: Column) -> Column:
    """The JVM text form of a double, with the fewest digits that read back to it."""
    number = col.cast("double")
    text = number.cast("string")
    shorter = []
    for decimals in (14, 15, 16):
        rounded = F.regexp_replace(F.format_string(f"%.{decimals}e", number), r"(\.[0-9]+?)0*e([+-])0*([0-9]+)$", "$1E$2$3")
        rounded = F.replace(rounded, F.lit("E+"), F.lit("E"))
        shorter.append(F.when(rounded.try_cast("double") == number, rounded))
    scientific = (F.abs(number) >= 1e7) | (F.abs(number) < 1e-3)
    return F.when(scientific & text.rlike(r"^-?[0-9]\.[0-9]{15,}E"), F.coalesce(*shorter, text)).otherwise(text)


def reading_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """``SensorReading(id,timestamp,temperature)``, the printed reading record."""
    return F.concat(F.lit("SensorReading("), id_col, F.lit(","), ts_col.cast("string"),
                    F.lit(","), double_text(temp_col), F.lit(")"))


def tuple_text(*cols: Column) -> Column:
    """``(a,b,...)``, the printed form of a tuple; values inserted as they are."""
    parts = [c.cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def labelled(label: str, text: Column) -> Column:
    """``<label>> <text>``, the form of a labelled print."""
    return F.concat(F.lit(label), F.lit("> "), text)


def java_double_text(value: float) -> str:
    """Python form of :func:`double_text`, for user functions written in Python.

    ``repr`` gives the shortest round-trip digits; they are laid out as the
    JVM does: plain between 10^-3 and 10^7, else ``d.dddE<exponent>``.
    """
    if value != value:
        return "NaN"
    if value in (float("inf"), float("-inf")):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if str(value).startswith("-") else "0.0"
    magnitude = abs(value)
    if 1e-3 <= magnitude < 1e7:
        return repr(value)
    mantissa, _, exponent = f"{magnitude!r}".partition("e")
    if not exponent:
        int_part, _, frac = mantissa.partition(".")
        digits = (int_part + frac).lstrip("0")
        exp = len(int_part.lstrip("0")) - 1 if int_part.strip("0") else -(len(frac) - len(frac.lstrip("0")) + 1)
    else:
        int_part, _, frac = mantissa.partition(".")
        digits = int_part + frac
        exp = int(exponent)
    digits = digits.rstrip("0") or "0"
    sign = "-" if value < 0 else ""
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"
