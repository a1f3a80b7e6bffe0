"""SQL building blocks for checking the jobs against an independent engine.

The queries in ``sluice.plans`` carry reference SQL (DuckDB dialect) that
states what they return over the same Parquet tables, registered as views
under their table names.  Tests run both and compare.  These helpers hold the
parts many of those statements share: the reading-line parse rules and the
JVM text form of a double.
"""

from __future__ import annotations

# Trim of U+0000..U+0020 at both ends, in RE2 syntax.
_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def strip_sql(x: str) -> str:
    return _STRIP.format(x=x)


def java_double_sql(x: str) -> str:
    """DuckDB expression printing double ``x`` as the JVM's ``Double.toString``.

    DuckDB prints the shortest round-trip digits in Python's layout; this
    rearranges them into the JVM layout (``1.0E7``, ``1.0E-4``, ``NaN``).
    """
    s = f"CAST({x} AS VARCHAR)"
    body = f"ltrim({s}, '-')"
    sign = f"(CASE WHEN starts_with({s}, '-') THEN '-' ELSE '' END)"
    int_part = f"split_part({body}, '.', 1)"
    frac = f"split_part({body}, '.', 2)"
    sig_small = f"ltrim({frac}, '0')"
    big_digits = f"rtrim({int_part} || {frac}, '0')"
    mant = f"split_part({s}, 'e', 1)"
    return (
        f"(CASE WHEN isnan({x}) THEN 'NaN' "
        f"WHEN isinf({x}) THEN (CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END) "
        f"WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN {s} "
        f"WHEN contains({s}, 'e') THEN "
        f"(CASE WHEN contains({mant}, '.') THEN {mant} ELSE {mant} || '.0' END) "
        f"|| 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR) "
        f"WHEN abs({x}) >= 1 THEN {sign} || substr({big_digits}, 1, 1) || '.' "
        f"|| coalesce(nullif(substr({big_digits}, 2), ''), '0') "
        f"|| 'E' || CAST(length({int_part}) - 1 AS VARCHAR) "
        f"ELSE {sign} || substr({sig_small}, 1, 1) || '.' "
        f"|| coalesce(nullif(substr({sig_small}, 2), ''), '0') "
        f"|| 'E-' || CAST(length({frac}) - length({sig_small}) + 1 AS VARCHAR) END)"
    )


def reading_text_sql(id_: str, ts: str, temp: str) -> str:
    return f"('SensorReading(' || {id_} || ',' || CAST({ts} AS VARCHAR) || ',' || {java_double_sql(temp)} || ')')"


def parse_ctes(source: str = "reading_lines", seq: str = "line_id", value: str = "value",
               extra: str = "") -> str:
    """CTEs ``reading_parts`` and ``reading_checked`` over ``source``.

    ``reading_checked`` has one row per input line with ``seq``, ``value``,
    ``id``, ``ts``, ``temperature`` and ``reason`` (null when accepted).
    """
    extra_cols = f", {extra}" if extra else ""
    return f"""
reading_parts AS (
  SELECT {seq} AS seq, {value} AS value{extra_cols},
         string_split(regexp_replace({value}, ',+$', ''), ',') AS parts
  FROM {source}
),
reading_fields AS (
  SELECT *, {strip_sql('parts[1]')} AS f1, {strip_sql('parts[2]')} AS f2,
         {strip_sql('parts[3]')} AS f3
  FROM reading_parts
),
reading_checked AS (
  SELECT *, f1 AS id,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(f3 AS DOUBLE) END AS temperature,
    CASE WHEN value IS NULL OR len(parts) < 3 THEN 'fields'
         WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'timestamp'
         WHEN NOT regexp_full_match(f3, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
              OR TRY_CAST(f3 AS DOUBLE) IS NULL THEN 'temperature'
    END AS reason
  FROM reading_fields
)"""


READINGS_CTE = parse_ctes() + """,
readings AS (
  SELECT seq, id, ts AS "timestamp", temperature FROM reading_checked WHERE reason IS NULL
)"""

ROLLED_CTE = READINGS_CTE + """,
rolled AS (
  SELECT seq, id,
         first_value("timestamp") OVER (PARTITION BY id ORDER BY seq)
           + row_number() OVER (PARTITION BY id ORDER BY seq) - 1 AS "timestamp",
         temperature
  FROM readings
),
tagged AS (
  SELECT *, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag
  FROM rolled
)"""
