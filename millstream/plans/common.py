"""Loading the input tables and the shared decode/conform steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.functions.decode import decode_readings, with_label
from millstream.operators.catalog import conform, valid_readings
from millstream.sources.catalog import sensor_catalog
from millstream.sources.topic import read_envelopes


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def envelopes(spark: SparkSession, tables: str) -> DataFrame:
    return read_envelopes(spark, table_path(tables, "envelopes"))


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The checked sensor catalog, with its ``plant`` column."""
    return sensor_catalog(spark.read.parquet(table_path(tables, "sensors")), extra=("plant",))


def feeds(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "feeds"))


def samples(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "samples"))


def readings(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings: key, sensor, machine, units, time, value, timestamp."""
    return decode_readings(envelopes(spark, tables))


def labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings with their ``label``."""
    return with_label(readings(spark, tables))


def conformed(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded reading, folded and tagged by catalog validation."""
    return conform(labelled(spark, tables), catalog(spark, tables))


def valid(spark: SparkSession, tables: str) -> DataFrame:
    """Valid readings with catalog values (and ``catalog_units``)."""
    return valid_readings(conformed(spark, tables))


CONFORMED_COLUMNS = [
    "key", "sensor", "machine", "units", "time", "value", "timestamp", "label", "mean", "stddev", "plant",
]
REJECTED_COLUMNS = ["key", "sensor", "machine", "units", "time", "value", "timestamp", "reason"]


# DuckDB SQL that decodes ``envelope_rows`` the way ``decode_readings`` does, for
# checking jobs against an independent engine.  Unquoted NaN/Infinity tokens
# (which Spark's JSON reader accepts) are quoted first so DuckDB can parse
# the body; a quoted "NaN" then reads as NaN for ``value``, like Spark.  A
# body that is not one JSON object gives NULL fields; an ill-typed field is
# NULL; a non-string token in a text field keeps its JSON text.
DECODED_READINGS_SQL = r"""
env_text AS (
    SELECT *, decode(key) AS key_text, decode(value) AS body FROM envelope_rows
),
env_json AS (
    SELECT *,
        CASE WHEN json_valid(fixed) AND json_type(fixed) = 'OBJECT' THEN fixed END AS j
    FROM (
        SELECT *, regexp_replace(body, '(:\s*)(NaN|-?Infinity)', '\1"\2"', 'g') AS fixed
        FROM env_text
    )
),
readings AS (
    SELECT
        key_text AS key,
        json_extract_string(j, '$.sensor') AS sensor,
        json_extract_string(j, '$.machine') AS machine,
        json_extract_string(j, '$.units') AS units,
        CASE WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) END AS time,
        CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE)
             WHEN json_type(j, '$.value') = 'VARCHAR'
                  AND json_extract_string(j, '$.value') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
             THEN TRY_CAST(replace(replace(json_extract_string(j, '$.value'), 'INF', 'Infinity'), '+', '') AS DOUBLE)
        END AS value,
        timestamp,
        topic,
        partition,
        "offset",
        body
    FROM env_json
)
"""


# The archive as it is, for the decoding SQL above.
ENVELOPE_ROWS_SQL = "envelope_rows AS (SELECT * FROM envelopes)"

# DuckDB: decoded readings folded, labelled and validated like ``conform``.
CONFORMED_SQL = """
folded AS (
    SELECT key, lower(sensor) AS sensor, lower(machine) AS machine, units, time, value, timestamp,
           key || ' (' || units || ')' AS label, partition, "offset"
    FROM readings
),
tagged AS (
    SELECT f.*, c.mean, c.stddev, c.plant, c.machine AS catalog_machine, c.units AS catalog_units,
           CASE WHEN c.sensor IS NULL THEN 'unknown_sensor'
                WHEN f.machine IS NULL OR f.machine <> c.machine THEN 'wrong_machine' END AS reason
    FROM folded f LEFT JOIN sensors c ON f.sensor = c.sensor
),
valid AS (SELECT * FROM tagged WHERE reason IS NULL)
"""

# Prefix for SQL over decoded readings of the whole archive.
READINGS_PREFIX_SQL = f"WITH {ENVELOPE_ROWS_SQL}, {DECODED_READINGS_SQL}"

# Prefix for SQL over the conformed readings of the whole archive.
CONFORMED_PREFIX_SQL = f"{READINGS_PREFIX_SQL}, {CONFORMED_SQL}"

