"""Windowed and grouped averages over the archive, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.decode import payload_time
from millstream.functions.encode import floor_div
from millstream.operators.aggregate import (
    average_of_windows,
    hour_start,
    is_number,
    utc_day,
    window_counts,
    windowed_average,
)
from millstream.plans import common
from millstream.session import run_folder

WINDOW = "10 minutes"
SLIDE = "5 minutes"

R = common.READINGS_PREFIX_SQL
C = common.CONFORMED_PREFIX_SQL
# DuckDB: each reading in its two 10-minute windows starting every 5 minutes.
_SLIDING = f"""{R},
series AS (SELECT epoch_us(timestamp) AS us, key || ' (' || units || ')' AS key, value FROM readings),
placed AS (
    SELECT (us // 300000000 - k) * 300000000 AS ws, key, value
    FROM series, (VALUES (0), (1)) AS shift(k)
)"""
_WINDOW_COLS = (
    "timezone('UTC', make_timestamp(ws)) AS window_start, "
    "timezone('UTC', make_timestamp(ws + 600000000)) AS window_end"
)

# Reference SQL (DuckDB, over tables registered under their names).
SLIDING_AVERAGE_SQL = f"{_SLIDING} SELECT {_WINDOW_COLS}, key, avg(value) AS value FROM placed GROUP BY ws, key"
LABEL_MINUTE_ROLLUP_SQL = f"""{R}
SELECT key || ' (' || units || ')' AS key,
       timezone('UTC', make_timestamp(epoch_us(timestamp) // 60000000 * 60000000)) AS minute_start,
       count(*) AS n, count(value) AS n_values, avg(value) AS value, min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY 1, 2"""
TUMBLING_AVERAGE_SQL = f"""{R},
placed AS (
    SELECT (epoch_us(timestamp) // 600000000) * 600000000 AS ws, key || ' (' || units || ')' AS key, value
    FROM readings
)
SELECT {_WINDOW_COLS}, key, avg(value) AS value FROM placed GROUP BY ws, key"""
WINDOW_RECORD_COUNTS_SQL = f"""{_SLIDING}
SELECT timezone('UTC', make_timestamp(ws)) AS window_start, key, count(*) AS n, count(value) AS n_values
FROM placed GROUP BY ws, key"""
WINDOW_MEAN_OF_MEANS_SQL = f"""{_SLIDING},
windows AS (SELECT ws, key, avg(value) AS value FROM placed GROUP BY ws, key)
SELECT key, avg(value) AS value FROM windows GROUP BY key"""
PAYLOAD_TIME_AVERAGE_SQL = f"""{R},
placed AS (
    SELECT (time * 1000 // 300000000 - k) * 300000000 AS ws, key || ' (' || units || ')' AS key, value
    FROM readings, (VALUES (0), (1)) AS shift(k) WHERE time IS NOT NULL
)
SELECT {_WINDOW_COLS}, key, avg(value) AS value, count(*) AS n FROM placed GROUP BY ws, key"""
MACHINE_AVERAGE_SQL = f"""{C}
SELECT machine, units, avg(value) AS value, count(*) AS n, count(DISTINCT sensor) AS n_sensors
FROM valid GROUP BY machine, units"""
HOURLY_MACHINE_AVERAGE_SQL = f"""{C}
SELECT timezone('UTC', make_timestamp((epoch_us(timestamp) // 3600000000) * 3600000000)) AS hour_start,
       machine, sensor, avg(value) AS value, count(*) AS n
FROM valid GROUP BY 1, machine, sensor"""
PLANT_DAILY_AVERAGE_SQL = f"""{C}
SELECT plant, sensor, CAST(timezone('UTC', timestamp) AS DATE) AS day, avg(value) AS value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM valid WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY plant, sensor, 3"""


def _label_series(spark: SparkSession, tables: str) -> DataFrame:
    return common.labelled(spark, tables).select("timestamp", F.col("label").alias("key"), "value", "time")


def sliding_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per label in every 10-minute window sliding by 5 minutes (envelope time)."""
    return windowed_average(_label_series(spark, tables), WINDOW, SLIDE)


def tumbling_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per label in non-overlapping 10-minute windows."""
    return windowed_average(_label_series(spark, tables), WINDOW, None)


def window_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records and non-NULL values per label and sliding window."""
    return window_counts(_label_series(spark, tables), WINDOW, SLIDE)


def window_mean_of_means(spark: SparkSession, tables: str) -> DataFrame:
    """Store the sliding windows, then average each label's window means.

    The windows are written as a table first and the summary reads that
    table, as a dashboard would; each window weighs once.
    """
    path = run_folder(spark, "window_mean_of_means") + "/windows"
    windowed_average(_label_series(spark, tables), WINDOW, SLIDE).write.parquet(path)
    return average_of_windows(spark.read.parquet(path))


def payload_time_average(spark: SparkSession, tables: str) -> DataFrame:
    """Sliding 10/5-minute means per label on the body's reading time."""
    s = _label_series(spark, tables).withColumn("event_time", payload_time("time"))
    s = s.where(F.col("event_time").isNotNull())
    return windowed_average(s, WINDOW, SLIDE, time_col="event_time", with_count=True)


def machine_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of valid readings per folded machine and unit, with sensor count."""
    v = common.valid(spark, tables)
    return v.groupBy("machine", "units").agg(
        F.avg("value").alias("value"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("sensor").alias("n_sensors"),
    )


def hourly_machine_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of valid readings per UTC hour, machine and sensor."""
    v = common.valid(spark, tables)
    return v.groupBy(hour_start("timestamp").alias("hour_start"), "machine", "sensor").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")
    )


def plant_daily_average(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean, minimum and maximum per plant and sensor (UTC days)."""
    v = common.valid(spark, tables).where(is_number("value"))
    return v.groupBy("plant", "sensor", utc_day("timestamp").alias("day")).agg(
        F.avg("value").alias("value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n"),
    )


def label_minute_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Per label and UTC minute of envelope time: rows, values, mean, min and max.

    The downsampled table dashboards and long-term storage keep instead of
    raw readings: one partial aggregate per task, then one shuffle on
    (label, minute), whose size grows with labels and time span only.
    """
    s = _label_series(spark, tables)
    minute = F.timestamp_micros(floor_div(F.unix_micros("timestamp"), 60_000_000) * F.lit(60_000_000))
    return s.groupBy("key", minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
