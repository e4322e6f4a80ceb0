"""Ingest jobs: read the topic archive, decode, parse, label and time readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.decode import (
    decode_envelope,
    parse_payload,
    payload_time,
    rescaled_time,
)
from millstream.functions.decode import sensor_label as label_of
from millstream.functions.names import normalize_names
from millstream.operators.aggregate import average_by
from millstream.operators.quality import key_payload_mismatch as _mismatch
from millstream.operators.quality import malformed_payloads
from millstream.operators.views import query_view
from millstream.plans import common
from millstream.schemas import ENVELOPE_SCHEMA, READING_FIELDS
from millstream.session import run_folder

DECODED_VIEW = "decoded_readings"

R = common.READINGS_PREFIX_SQL

# Reference SQL (DuckDB, over tables registered under their names).
TOPIC_SCAN_SQL = 'SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM envelopes'
ENVELOPE_DECODE_SQL = "SELECT decode(key) AS key, decode(value) AS value, timestamp FROM envelopes"
PAYLOAD_PARSE_SQL = f'{R} SELECT partition, "offset", sensor, machine, units, time, value FROM readings'
PAYLOAD_MALFORMED_SQL = f"""{R}
SELECT partition, "offset", body,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN sensor IS NULL AND machine IS NULL AND units IS NULL AND time IS NULL AND value IS NULL
            THEN 'unparsed' ELSE 'missing_field' END AS problem
FROM readings
WHERE sensor IS NULL OR machine IS NULL OR units IS NULL OR time IS NULL OR value IS NULL"""
READING_FLATTEN_SQL = f"{R} SELECT key, sensor, machine, units, time, value, timestamp FROM readings"
NAMES_NORMALIZE_SQL = (
    f"{R} SELECT key, lower(sensor) AS sensor, lower(machine) AS machine, units, time, value, timestamp FROM readings"
)
SENSOR_LABEL_SQL = f"{R} SELECT key, units, key || ' (' || units || ')' AS label FROM readings"
EVENT_TIME_SQL = f"""{R}
SELECT partition, "offset", timestamp AS envelope_time,
       timezone('UTC', make_timestamp(time * 1000)) AS payload_time
FROM readings"""
EVENT_TIME_RESCALED_SQL = """
SELECT partition, "offset", timestamp,
       timezone('UTC', make_timestamp((epoch_us(timestamp) // 1000000) * 1000)) AS rescaled
FROM envelopes"""
KEY_PAYLOAD_MISMATCH_SQL = f'{R} SELECT partition, "offset", key, sensor FROM readings WHERE key IS DISTINCT FROM sensor'
LABELLED_SERIES_REFERENCE_SQL = f"{R} SELECT timestamp, key || ' (' || units || ')' AS key, value FROM readings"
INGEST_ENVELOPES_SQL = f"""{R}
SELECT key, sensor, machine, units, time, value, timestamp, key || ' (' || units || ')' AS label FROM readings"""
SENSOR_AVERAGE_SQL = f"{R} SELECT key || ' (' || units || ')' AS key, avg(value) AS value FROM readings GROUP BY 1"

# The labelled series as SQL over the decoded-readings view.
LABELLED_SERIES_SQL = f"""
SELECT timestamp, concat(key, ' (', units, ')') AS key, value
FROM {DECODED_VIEW}
"""


def topic_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The archive exactly as a topic source delivers it: all seven columns."""
    return common.envelopes(spark, tables).select(*ENVELOPE_SCHEMA.fieldNames())


def envelope_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Key and body as text beside the record time; connector columns dropped."""
    return decode_envelope(common.envelopes(spark, tables))


def payload_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Each body parsed with the fixed reading schema, bad input as NULL fields."""
    env = common.envelopes(spark, tables)
    parsed = env.select("partition", "offset", parse_payload(F.col("value").cast("string")).alias("p"))
    return parsed.select("partition", "offset", *[F.col(f"p.{f}").alias(f) for f in READING_FIELDS])


def payload_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose body does not yield a complete reading, with the problem."""
    return malformed_payloads(common.envelopes(spark, tables))


def reading_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """The seven flat decoded columns."""
    return common.readings(spark, tables)


def names_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings with sensor and machine lower-cased."""
    return normalize_names(common.readings(spark, tables))


def sensor_label(spark: SparkSession, tables: str) -> DataFrame:
    """Key, unit and the ``key (units)`` label of every record."""
    r = common.readings(spark, tables)
    return r.select("key", "units", label_of("key", "units").alias("label"))


def event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Envelope time (the default event time) and the body's time as an instant."""
    env = common.envelopes(spark, tables)
    t = parse_payload(F.col("value").cast("string")).getField("time")
    return env.select(
        "partition",
        "offset",
        F.col("timestamp").alias("envelope_time"),
        payload_time(t).alias("payload_time"),
    )


def event_time_rescaled(spark: SparkSession, tables: str) -> DataFrame:
    """The envelope time beside whole seconds misread as milliseconds."""
    env = common.envelopes(spark, tables)
    return env.select("partition", "offset", "timestamp", rescaled_time("timestamp").alias("rescaled"))


def key_payload_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose key and body sensor disagree."""
    return _mismatch(common.envelopes(spark, tables))


def labelled_series(spark: SparkSession, tables: str) -> DataFrame:
    """SQL over the decoded-readings view: ``timestamp, key (label), value``."""
    return query_view(common.readings(spark, tables), DECODED_VIEW, LABELLED_SERIES_SQL)


def ingest_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the whole archive into the readings table and register it as a view.

    The table is written under the shared folder and read back, so later
    jobs (and SQL over the view) start from decoded rows.
    """
    out = run_folder(spark, "ingest_envelopes") + "/readings"
    common.labelled(spark, tables).write.parquet(out)
    table = spark.read.parquet(out)
    table.createOrReplaceTempView(DECODED_VIEW)
    return table


def sensor_average(spark: SparkSession, tables: str) -> DataFrame:
    """Batch mean of every ``sensor (units)`` label over the whole archive."""
    r = common.readings(spark, tables)
    return average_by(r.select(label_of("key", "units").alias("key"), "value"))
