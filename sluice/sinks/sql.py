"""Latest-value upserts into a SQL table, set-based.

The reading jobs keep a table ``temperatures(sensor, temp)`` with each
sensor's latest temperature: an ``UPDATE`` by sensor, then an ``INSERT`` when
no row matched.  Applied one reading at a time that is two round trips per
record; here it is one merge per batch:

1. reduce the readings to one row per sensor (the largest ``seq`` wins,
   whatever its timestamp) - a partial aggregation;
2. every target row whose sensor matches takes that temperature (a sensor
   stored twice changes twice: there is no key constraint);
3. sensors without a target row are appended once.

:func:`merge_latest` does this on DataFrames (file tables);
:func:`jdbc_upsert` stages the reduced rows with ``write.jdbc`` and runs the
two set-based statements in one transaction, so a replayed batch leaves the
same table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.readings import latest_per_key


def latest_values(readings: DataFrame, key: str = "id", order_col: str = "seq",
                  value_col: str = "temperature") -> DataFrame:
    """``(key, value)`` of each key's last reading by ``order_col``."""
    return latest_per_key(readings, key, order_col, [value_col]).select(key, value_col)


def merge_latest(target: DataFrame, latest: DataFrame, target_key: str = "sensor",
                 target_value: str = "temp", key: str = "id", value: str = "temperature") -> DataFrame:
    """The target's rows after merging one latest value per key.

    Matching rows (exact key string, every copy) take the new value; keys
    without a row are appended; other rows, nulls and copies included, stay.
    Merging the same ``latest`` twice gives the same rows.
    """
    src = latest.select(F.col(key).alias("_k"), F.col(value).alias("_new"))
    updated = (target.join(src, target[target_key].eqNullSafe(src["_k"]), "left")
               .select(F.col(target_key),
                       F.when(F.col("_k").isNotNull(), F.col("_new")).otherwise(F.col(target_value))
                       .alias(target_value)))
    existing = target.select(F.col(target_key).alias("_k")).distinct()
    inserted = src.join(existing, "_k", "left_anti").select(F.col("_k").alias(target_key),
                                                           F.col("_new").alias(target_value))
    return updated.unionByName(inserted)


def upsert_audit(readings: DataFrame, target: DataFrame, target_key: str = "sensor",
                 key: str = "id") -> DataFrame:
    """Rows each reading's ``UPDATE`` changes, replayed in ``seq`` order.

    With ``n`` target rows for the id, every reading of it reports ``n``.
    With none, its first reading reports 0 (and inserts), later ones 1.
    The per-id statistics are a grouped count and a grouped minimum; the
    join back to the readings is split by adaptive execution when an id is
    hot, or broadcast when the statistics turn out small.
    """
    stored = target.groupBy(F.col(target_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    first = readings.groupBy(F.col(key).alias("_k")).agg(F.min("seq").alias("_first_seq"))
    stats = first.join(stored, "_k", "left")
    joined = readings.join(stats, readings[key].eqNullSafe(stats["_k"]))
    updated = (F.when(F.col("_n").isNotNull(), F.col("_n"))
               .when(F.col("seq") == F.col("_first_seq"), F.lit(0))
               .otherwise(F.lit(1)))
    return joined.select("seq", F.col(key), updated.cast("long").alias("updated"))


def merge_statements(table: str, staging: str, key: str = "sensor", value: str = "temp") -> list[str]:
    """The two set-based statements of a latest-value upsert, portable SQL."""
    return [
        f'UPDATE {table} SET "{value}" = (SELECT s."{value}" FROM {staging} s '
        f'WHERE s."{key}" = {table}."{key}") '
        f'WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s."{key}" = {table}."{key}")',
        f'INSERT INTO {table} ("{key}", "{value}") SELECT s."{key}", s."{value}" FROM {staging} s '
        f'WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t."{key}" = s."{key}")',
    ]


def ledger_statement(ledger: str, batch_id: str) -> str:
    """Note that a batch was merged; fails if it was before, as ``batch_id`` is the ledger's key."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(f"batch ids have letters, digits, dots, dashes and underscores only: {batch_id!r}")
    return f"INSERT INTO {ledger} (batch_id) VALUES ('{batch_id}')"


def merge_once(run: Callable[[str], object], was_merged: Callable[[str], bool], statements: list[str], ledger: str, batch_id: str) -> bool:
    """Merge a staged batch inside the caller's transaction unless the ledger has it; returns whether it did.

    ``run`` executes a statement and ``was_merged`` says whether a query has rows.
    """
    note = ledger_statement(ledger, batch_id)
    if was_merged(f"SELECT batch_id FROM {ledger} WHERE batch_id = '{batch_id}'"):
        return False
    # First the note: of two runs of the same batch at once, one stops here.
    for statement in [note, *statements]:
        run(statement)
    return True


def jdbc_upsert(spark: SparkSession, latest: DataFrame, url: str, table: str, staging: str, ledger: str, batch_id: str,
                properties: dict[str, str] | None = None, key: str = "sensor", value: str = "temp") -> bool:
    """Upsert one row per key into a JDBC table, once per ``batch_id``; returns False for a repeated batch.

    ``latest`` holds one row per key (``key``, ``value``).  Rows are staged
    in parallel by the executors; the merge itself is two statements run in
    the database.  They share a transaction with a row in ``ledger``, a table whose
    primary key is ``batch_id VARCHAR``, so a replay after a lost answer changes
    nothing.  Connection details come from the caller; there are no defaults.
    """
    props = dict(properties or {})
    latest.select(F.col(key), F.col(value)).write.mode("overwrite").jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        merged = merge_once(stmt.executeUpdate, lambda query: stmt.executeQuery(query).next(),
                            merge_statements(table, staging, key, value), ledger, batch_id)
        conn.commit()
        return merged
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
