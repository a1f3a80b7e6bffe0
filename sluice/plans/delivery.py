"""Delivery jobs: readings to a SQL table, a key-value hash, a search index,
a message topic, the console, a user sink, and two targets at once.

Each job computes what to write as a DataFrame, writes it, and returns what
the target holds afterwards (read back where the target is a folder).
Targets live under the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import readings as rd
from sluice.plans.readings import accepted_readings, stored_readings
from sluice.plans.reference_sql import READINGS_CTE, java_double_sql, reading_text_sql
from sluice.session import new_path
from sluice.sinks import files, foreach, keyvalue, search_index, sql, tables, topic
from sluice.sinks.quarantine import set_apart
from sluice.sources.tables import BATCH_BYTES, read_table, stream_table
from sluice.streaming.runner import run_available

LABEL = "stream1:"
CONSOLE_CAP = 20
LINE_SCHEMA = "line_id BIGINT, file_path STRING, line_no INT, value STRING"


def temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperatures").select("sensor", "temp")


def upsert_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each reading's update statement changes (0: the sensor was inserted)."""
    return sql.upsert_audit(accepted_readings(spark, tables_dir), temperatures(spark, tables_dir))


def readings_sql_upsert_job(spark: SparkSession, tables_dir: str, write: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """The latest-temperature table after upserting every sensor's last reading.

    The merged table is written as a new version of the target (one
    transaction: readers see the old or the new version), with the rows that each
    reading's update changes beside it, in ``audit``.  ``write(latest, batch_id)`` also
    updates a table elsewhere: :func:`sluice.sinks.sql.jdbc_upsert` does it in one
    transaction, once per ``batch_id``.
    """
    root = new_path(spark, "temperatures-sql")
    tables.write_version(temperatures(spark, tables_dir), f"{root}/table")
    readings = stored_readings(spark, tables_dir, "readings-sql-upsert")
    target = tables.read_current(spark, f"{root}/table")
    sql.upsert_audit(readings, target).write.parquet(f"{root}/audit")
    latest = sql.latest_values(readings)
    tables.write_version(sql.merge_latest(target, latest), f"{root}/table")
    if write is not None:
        write(latest.select(F.col("id").alias("sensor"), F.col("temperature").alias("temp")), root.rsplit("/", 1)[-1])
    return tables.read_current(spark, f"{root}/table")


def latest_temperature_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest temperatures into a file table, written as a new version."""
    root = new_path(spark, "temperatures-table")
    tables.write_version(temperatures(spark, tables_dir), root)
    latest = sql.latest_values(accepted_readings(spark, tables_dir))
    tables.write_version(sql.merge_latest(tables.read_current(spark, root), latest), root)
    return tables.read_current(spark, root)


def readings_hash_job(spark: SparkSession, tables_dir: str, client_factory: Callable[[], object] | None = None) -> DataFrame:
    """The temperature-text to sensor-id hash after every reading's write.

    The readings reduce to one value per field before anything is written,
    so replaying the input writes the same hash.  The hash is kept as a
    table of ``(hash, field, value)``, and sent to the key-value store that
    ``client_factory`` connects to, if given.  All readings are printed by the
    tasks that hold them.
    """
    readings = stored_readings(spark, tables_dir, "readings-hash")
    files.print_records(rd.render_records(readings), "value")
    root = new_path(spark, "hash")
    tables.write_version(keyvalue.hash_fields(readings), root)
    if client_factory is not None:
        keyvalue.write_hash(tables.read_current(spark, root), client_factory)
    return tables.read_current(spark, root)


def readings_index_job(spark: SparkSession, tables_dir: str, client_factory: Callable[[], object] | None = None) -> DataFrame:
    """One string-valued search document per reading, with a replay-safe id.

    The documents are written as bulk index requests (NDJSON action and source
    lines) for index ``sensor2``, type ``TestData``, and sent to the index that
    ``client_factory`` connects to, if given.  The readings are printed; the
    documents are returned.
    """
    readings = stored_readings(spark, tables_dir, "readings-index")
    doc_id = F.concat(F.lit("reading_lines-"), F.col("seq").cast("string"))
    docs = search_index.reading_documents(readings, doc_id)
    search_index.bulk_lines(docs).write.mode("errorifexists").option("lineSep", "\n").text(
        new_path(spark, "index-bulk"))
    if client_factory is not None:
        search_index.send_bulk(docs, client_factory)
    files.print_records(rd.render_records(readings), "value")
    return docs


def readings_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered readings published to the output topic without a key, and printed.

    Reading lines are read as a checkpointed stream; each micro-batch's
    messages are kept once (a replayed micro-batch rewrites its own folder)
    and printed.  Lines that do not parse are kept under ``lines/epoch=<n>/accepted=false``.
    """
    root = new_path(spark, "topic-kafka2sink")
    lines = stream_table(spark, tables_dir, "reading_lines", LINE_SCHEMA).select("line_id", "value")

    def publish(batch: DataFrame, epoch: int) -> None:
        readings, _, _ = set_apart(batch, f"{root}/lines/epoch={epoch}")
        rendered = rd.render_records(readings.withColumnRenamed("line_id", "seq"))
        topic.write_message_files(topic.encode_messages(rendered, topic.DEFAULT_TOPIC, keep=("seq",)),
                                  f"{root}/messages/epoch={epoch}", mode="overwrite")
        files.print_records(rendered, "value")

    run_available(rd.with_parse(lines).writeStream.foreachBatch(publish), f"{root}/_checkpoint",
                  f"readings-to-topic-{root[-12:]}")
    return spark.read.parquet(f"{root}/messages").select("seq", "topic", F.col("value").cast("string").alias("value"))


def topic_sink_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered readings as broker messages: null key, UTF-8 value, topic."""
    rendered = rd.render_records(accepted_readings(spark, tables_dir))
    return topic.encode_messages(rendered, topic.DEFAULT_TOPIC)


def labelled_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered readings printed through one writer as ``stream1:> ...``."""
    rendered = rd.render_records(accepted_readings(spark, tables_dir))
    lines = files.labelled_lines(rendered, LABEL)
    out = new_path(spark, "labelled-print")
    files.one_writer(lines).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A capped sample of rendered readings, printed in full on the driver."""
    rendered = rd.render_records(accepted_readings(spark, tables_dir))
    shown = files.console_sample(rendered, CONSOLE_CAP)
    return spark.createDataFrame([(v,) for v in shown], "value string")


def udf_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered readings delivered through a user sink with open/write/close hooks."""
    rendered = rd.render_records(accepted_readings(spark, tables_dir))
    out = new_path(spark, "user-sink")
    foreach.deliver(rendered, lambda: foreach.FileRecordWriter(out, ("seq", "value")))
    return spark.read.schema("seq BIGINT, value STRING").json(out).dropDuplicates(["seq", "value"])


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stream of rendered readings written to a topic and the console per micro-batch."""
    root = new_path(spark, "fan-out")
    lines = stream_table(spark, tables_dir, "reading_lines", LINE_SCHEMA, bytes_per_batch=BATCH_BYTES)
    rendered = rd.render_records(rd.parse_readings(lines))

    def to_topic(batch: DataFrame, epoch: int) -> None:
        msgs = topic.encode_messages(batch, topic.DEFAULT_TOPIC, keep=("seq",))
        topic.write_message_files(msgs, f"{root}/topic/epoch={epoch}", mode="overwrite")

    def to_console(batch: DataFrame, epoch: int) -> None:
        files.print_records(batch, "value")
        batch.select("seq", F.col("value").alias("line")).write.mode("overwrite").parquet(
            f"{root}/console/epoch={epoch}")

    writer = rendered.writeStream.foreachBatch(foreach.fan_out_batch({"topic": to_topic, "console": to_console}))
    run_available(writer, f"{root}/_checkpoint", f"fan-out-{root[-12:]}")
    got_topic = spark.read.parquet(f"{root}/topic").select(
        F.lit("topic").alias("target"), "seq", F.col("value").cast("string").alias("value"))
    got_console = spark.read.parquet(f"{root}/console").select(
        F.lit("console").alias("target"), "seq", F.col("line").alias("value"))
    return got_topic.unionByName(got_console)


# ---------------------------------------------------------------- reference SQL

_TEXT = reading_text_sql("id", '"timestamp"', "temperature")

UPSERT_AUDIT_SQL = f"""WITH {READINGS_CTE},
stored AS (SELECT sensor, count(*) AS n FROM temperatures GROUP BY sensor),
firsts AS (SELECT id, min(seq) AS first_seq FROM readings GROUP BY id)
SELECT r.seq, r.id, CAST(CASE WHEN s.n IS NOT NULL THEN s.n WHEN r.seq = f.first_seq THEN 0 ELSE 1 END
       AS BIGINT) AS updated
FROM readings r JOIN firsts f ON f.id = r.id LEFT JOIN stored s ON s.sensor = r.id"""

READINGS_SQL_UPSERT_JOB_SQL = f"""WITH {READINGS_CTE},
latest AS (SELECT id, arg_max(temperature, seq) AS t FROM readings GROUP BY id)
SELECT tt.sensor, CASE WHEN l.id IS NOT NULL THEN l.t ELSE tt.temp END AS temp
FROM temperatures tt LEFT JOIN latest l ON l.id = tt.sensor
UNION ALL
SELECT id, t FROM latest l WHERE NOT EXISTS (SELECT 1 FROM temperatures tt WHERE tt.sensor = l.id)"""

LATEST_TEMPERATURE_TABLE_MERGE_SQL = READINGS_SQL_UPSERT_JOB_SQL

READINGS_HASH_JOB_SQL = f"""WITH {READINGS_CTE}
SELECT 'sensor_temperature' AS hash, {java_double_sql("temperature")} AS field, arg_max(id, seq) AS value
FROM readings GROUP BY 2"""

READINGS_INDEX_JOB_SQL = f"""WITH {READINGS_CTE}
SELECT seq, 'reading_lines-' || CAST(seq AS VARCHAR) AS doc_id, id AS sensor_id,
       {java_double_sql("temperature")} AS temperature, CAST("timestamp" AS VARCHAR) AS "timestamp"
FROM readings"""

READINGS_TO_TOPIC_JOB_SQL = (f"WITH {READINGS_CTE} SELECT seq, 'kafka2sink' AS topic, {_TEXT} AS value "
                             "FROM readings")

TOPIC_SINK_ENCODE_SQL = (f"WITH {READINGS_CTE} SELECT CAST(NULL AS BLOB) AS key, encode({_TEXT}) AS value, "
                         "'kafka2sink' AS topic FROM readings")

LABELLED_SINK_SQL = f"WITH {READINGS_CTE} SELECT seq, 'stream1:> ' || {_TEXT} AS line FROM readings"

UDF_SINK_SQL = f"WITH {READINGS_CTE} SELECT seq, {_TEXT} AS value FROM readings"

FAN_OUT_SQL = (f"WITH {READINGS_CTE} SELECT 'topic' AS target, seq, {_TEXT} AS value FROM readings "
               f"UNION ALL SELECT 'console', seq, {_TEXT} FROM readings")
