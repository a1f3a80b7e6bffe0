"""Key-value hash sink: ``HSET <hash> <field> <value>`` per record.

What to write is computed first, as a DataFrame: the mapper's field and
value are Column expressions, and because a later write to a field replaces
an earlier one, the records reduce to one row per field (the largest
``seq`` wins) before anything is sent.  Replaying the input therefore
leaves the hash unchanged.  The writer sends each partition's fields in
pipelined chunks through a client the caller's factory creates on the
executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.render import double_text

DEFAULT_HASH = "sensor_temperature"


def hash_fields(records: DataFrame, field: Column | None = None, value: Column | None = None,
                hash_name: str = DEFAULT_HASH, order_col: str = "seq") -> DataFrame:
    """``(hash, field, value)``, one row per field holding its last write.

    The default mapper is the reading jobs' one: the field is the
    temperature text and the value the sensor id.  Fields group on their
    text, so ``-0.0`` and ``0.0`` stay apart.
    """
    field = field if field is not None else double_text(F.col("temperature"))
    value = value if value is not None else F.col("id")
    staged = records.select(F.col(order_col).alias("_seq"), field.alias("field"), value.alias("value"))
    latest = staged.groupBy("field").agg(F.max_by("value", "_seq").alias("value"))
    return latest.select(F.lit(hash_name).alias("hash"), "field", "value")


def write_hash(fields: DataFrame, client_factory: Callable[[], object], chunk: int = 500) -> None:
    """Send ``(hash, field, value)`` rows with ``client.hset`` in pipelined chunks.

    ``client_factory`` runs on the executors and returns an object with
    ``hset(name, mapping)`` (a Redis-style client) and optionally ``close()``.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, dict[str, str]] = {}
            n = 0
            for row in rows:
                batch.setdefault(row["hash"], {})[row["field"]] = row["value"]
                n += 1
                if n >= chunk:
                    for name, mapping in batch.items():
                        client.hset(name, mapping=mapping)
                    batch, n = {}, 0
            for name, mapping in batch.items():
                client.hset(name, mapping=mapping)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    fields.foreachPartition(send)
