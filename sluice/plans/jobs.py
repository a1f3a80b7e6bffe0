"""Command-line entry point: run one job over a tables folder, write its result.

    python -m sluice.plans.jobs <job> --tables <folder> --output <folder> [--rejects <folder>]

The job runs as a Spark application named after it.  The output folder must
not exist: a job never overwrites an earlier result.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import consumer_groups, delivery, documents, quality, readings, search, sensors, streams, topics, user_functions, words
from sluice.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sensor_route_merge": readings.sensor_route_merge,
    "sensor_filter_alerts": readings.sensor_filter_alerts,
    "parse_readings": readings.parse_readings,
    "parse_rejects": readings.parse_rejects,
    "rolling_reduce": readings.rolling_reduce,
    "running_level": readings.running_level,
    "batch_word_count_job": words.batch_word_count_job,
    "word_count": words.word_count,
    "running_word_count": words.running_word_count,
    "readings_sql_upsert_job": delivery.readings_sql_upsert_job,
    "upsert_audit": delivery.upsert_audit,
    "readings_hash_job": delivery.readings_hash_job,
    "readings_index_job": delivery.readings_index_job,
    "readings_to_topic_job": delivery.readings_to_topic_job,
    "document_request_session": documents.document_request_session,
    "document_history_job": documents.document_history_job,
    "doc_bulk_report": documents.doc_bulk_report,
    "search_top_k": search.search_top_k,
    "topic_relay_job": topics.topic_relay_job,
    "sensor_route_merge_stream": streams.sensor_route_merge_stream,
    "socket_running_word_count": streams.socket_running_word_count,
    "custom_source_levels": streams.custom_source_levels,
    "consumer_group_lag": topics.consumer_group_lag,
    "topic_resume_job": consumer_groups.topic_resume_job,
    "topic_hourly_temperatures": topics.topic_hourly_temperatures,
    "topic_labelled_print": topics.topic_labelled_print,
    "topic_upsert_stream": topics.topic_upsert_stream,
    "udf_keyed_reduce": user_functions.udf_keyed_reduce,
    "sensor_outages": sensors.sensor_outages,
    "sensor_outlier_readings": sensors.sensor_outlier_readings,
    "lab_plant_comparison": sensors.lab_plant_comparison,
    "readings_archive_job": sensors.readings_archive_job,
    "late_reading_report": quality.late_reading_report,
    "retried_readings": quality.retried_readings,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--rejects", default=None,
                        help="new folder for the reading lines that do not parse, with their line_id")
    args = parser.parse_args(argv)
    if args.master:
        spark = build_session(args.master, app_name=args.job)
    else:
        spark = SparkSession.builder.appName(args.job).getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    if args.rejects:
        readings.parse_rejects(spark, args.tables).write.mode("errorifexists").format(args.format).save(
            args.rejects)


if __name__ == "__main__":
    main()
