"""Reading-quality reports: timestamp units, late arrivals, retried lines.

Reading lines carry timestamps in seconds, and some gateways write
milliseconds instead; readings can arrive late, after newer readings of the
same sensor; and producers retry lines, so an identical line shows up again
shortly after the original.  These reports find such rows with ordered
per-key scans (the blocked scans of :mod:`sluice.operators.keyed`), so a hot
sensor or a frequent line does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import strip_controls
from sluice.operators.keyed import DEFAULT_BLOCK, blocked_scan, running_sum

# Epoch values above this are taken as milliseconds (1e11 s is in the year 5138).
MILLIS_ABOVE = 100_000_000_000


def seconds(ts: Column) -> Column:
    """A reading timestamp in seconds, whichever unit it was written in."""
    return F.when(_is_millis(ts), F.floor(ts / F.lit(1000))).otherwise(ts).cast("long")


def _is_millis(ts: Column) -> Column:
    return (ts > F.lit(MILLIS_ABOVE)) | (ts < F.lit(-MILLIS_ABOVE))


def timestamp_units(readings: DataFrame) -> DataFrame:
    """``(seq, id, timestamp, unit, seconds)`` with ``unit`` ``s`` or ``ms``."""
    unit = F.when(_is_millis(F.col("timestamp")), F.lit("ms")).otherwise(F.lit("s"))
    return readings.select("seq", "id", "timestamp", unit.alias("unit"),
                           seconds(F.col("timestamp")).alias("seconds"))


def late_readings(readings: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Readings older than a reading of the same sensor that arrived before them.

    ``newest_before`` is the largest timestamp (in seconds) among the
    sensor's earlier arrivals (smaller ``seq``); ``late_by`` is how many
    seconds this reading is behind it.  Only late readings are returned.
    """
    staged = readings.select("seq", "id", "timestamp", seconds(F.col("timestamp")).alias("_s"))

    def prefix(earlier, _upto):
        return [F.max("_bmax").over(earlier).alias("_max_before_block")]

    def inner(earlier, _upto):
        return [F.max("_s").over(earlier).alias("_in_block")]

    newest = F.greatest("_max_before_block", "_in_block").alias("newest_before")
    scanned = blocked_scan(staged, ["id"], ["seq"], [F.max("_s").alias("_bmax")], prefix, inner, [newest], block_size)
    late = scanned.filter(F.col("newest_before") > F.col("_s"))
    return late.select("seq", "id", "timestamp", "newest_before",
                       (F.col("newest_before") - F.col("_s")).alias("late_by"))


def nearby_repeats(rows: DataFrame, content: list[str], order_col: str, out_col: str, within: int,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose ``content`` columns equal those of a row at most ``within`` earlier in ``order_col``.

    ``out_col`` is the order value of the nearest such row.  Nulls equal each other.
    """
    def prefix(earlier, _upto):
        return [F.max("_blast").over(earlier).alias("_last_before_block")]

    def inner(earlier, _upto):
        return [F.max(order_col).over(earlier).alias("_in_block")]

    nearest = F.coalesce("_in_block", "_last_before_block").alias(out_col)
    scanned = blocked_scan(rows, content, [order_col], [F.max(order_col).alias("_blast")], prefix, inner, [nearest], block_size)
    return scanned.filter(F.col(order_col) - F.col(out_col) <= F.lit(within))


def retried_lines(lines: DataFrame, within: int = 100, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Lines that repeat an identical earlier line at most ``within`` lines before.

    ``(line_id, value, previous_line_id)``: the retry and the arrival of the
    line it repeats.  Empty and all-blank lines are not reported.
    """
    staged = lines.select("line_id", "value").filter(strip_controls(F.col("value")) != F.lit(""))
    return nearby_repeats(staged, ["value"], "line_id", "previous_line_id", within, block_size)


def alert_episodes(readings: DataFrame, threshold: float, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Longest runs of successive readings of one sensor above ``threshold`` (NaN is not above).

    ``(id, first_seq, last_seq, readings, peak, ended)``; ``ended`` tells whether a later
    reading of the sensor closed the run.  A run is named by the number of cool readings before it.
    """
    hot = (F.col("temperature") > threshold) & ~F.isnan("temperature")
    staged = readings.select("seq", "id", "temperature", F.coalesce(hot, F.lit(False)).alias("_hot"))
    scanned = running_sum(staged, ["id"], ["seq"], F.when(F.col("_hot"), 0).otherwise(1), "_run", block_size)
    runs = scanned.filter("_hot").groupBy("id", "_run").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("peak"))
    newest = readings.groupBy("id").agg(F.max("seq").alias("_newest"))
    return runs.join(newest, "id").select("id", "first_seq", "last_seq", "readings", "peak",
                                          (F.col("_newest") > F.col("last_seq")).alias("ended"))


def stored_against_latest(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a table ``stored`` (sensor, temp) with ``latest`` (id, temperature), one row per sensor of either.

    ``(sensor, latest_temp, stored_rows, matching_rows)``; NaN matches NaN, null matches nothing.
    """
    counted = stored.groupBy("sensor", "temp").agg(F.count(F.lit(1)).alias("_n"))
    both = counted.join(latest.select(F.col("id").alias("sensor"), F.col("temperature").alias("latest_temp")), "sensor", "full")
    matching = F.when(F.col("temp") == F.col("latest_temp"), F.col("_n")).otherwise(0)
    return both.groupBy("sensor").agg(F.max("latest_temp").alias("latest_temp"),
                                      F.sum(F.coalesce("_n", F.lit(0))).alias("stored_rows"),
                                      F.sum(matching).alias("matching_rows"))
