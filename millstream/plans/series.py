"""Jobs over each sensor's history of valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.operators import series
from millstream.operators.aggregate import is_number
from millstream.operators.stats import zscore_outliers
from millstream.plans import common
from millstream.plans.stats import IN_UNIT_PREFIX_SQL

# Reference SQL (DuckDB, over tables registered under their names).
STUCK_SENSORS_SQL = f"""{common.CONFORMED_PREFIX_SQL},
stamps AS (
    SELECT sensor, timestamp, CASE WHEN min(value) = max(value) THEN min(value) END AS value
    FROM valid WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY sensor, timestamp
),
turns AS (
    SELECT *, CASE WHEN value = lag(value) OVER (PARTITION BY sensor ORDER BY timestamp) THEN 0 ELSE 1 END AS turn
    FROM stamps
),
spells AS (SELECT *, sum(turn) OVER (PARTITION BY sensor ORDER BY timestamp) AS spell FROM turns)
SELECT sensor, min(timestamp) AS started, max(timestamp) AS ended, any_value(value) AS value, count(*) AS n
FROM spells WHERE value IS NOT NULL GROUP BY sensor, spell
HAVING max(timestamp) - min(timestamp) >= INTERVAL 1 HOUR"""
TIME_WEIGHTED_AVERAGE_SQL = f"""{IN_UNIT_PREFIX_SQL},
levels AS (
    SELECT sensor, epoch_us(timestamp) AS us, avg(DISTINCT value) AS level FROM in_unit GROUP BY sensor, timestamp
),
held AS (SELECT *, lead(us) OVER (PARTITION BY sensor ORDER BY us) AS until FROM levels),
hours AS (
    SELECT *, unnest(generate_series(us // 3600000000, (until - 1) // 3600000000)) AS hour
    FROM held WHERE until IS NOT NULL
),
parts AS (
    SELECT *, least(until, (hour + 1) * 3600000000) - greatest(us, hour * 3600000000) AS micros FROM hours
),
stamps AS (SELECT sensor, us // 3600000000 AS hour, count(*) AS n FROM levels GROUP BY ALL)
SELECT p.sensor, timezone('UTC', make_timestamp(p.hour * 3600000000)) AS hour_start,
       sum(level * micros) / sum(micros) AS value, sum(micros) / 1000000 AS covered, coalesce(any_value(s.n), 0) AS n
FROM parts p LEFT JOIN stamps s ON s.sensor = p.sensor AND s.hour = p.hour
GROUP BY p.sensor, p.hour"""
OUTLIER_CONTEXT_SQL = f"""{IN_UNIT_PREFIX_SQL},
outliers AS (
    SELECT DISTINCT sensor, timestamp, value, (value - mean) / stddev AS z
    FROM in_unit WHERE abs((value - mean) / stddev) > 4
),
points AS (SELECT sensor, timestamp, max(value) AS value FROM in_unit GROUP BY ALL),
asked AS (
    SELECT c.machine, o.*, d.sensor AS other_sensor, d.mean, d.stddev
    FROM outliers o JOIN sensors c ON c.sensor = o.sensor
    JOIN sensors d ON d.machine = c.machine AND d.sensor <> c.sensor
)
SELECT a.machine, a.sensor, a.timestamp, a.value, a.z, a.other_sensor, p.timestamp AS other_timestamp,
       p.value AS other_value, (p.value - a.mean) / a.stddev AS other_z
FROM asked a ASOF LEFT JOIN points p ON p.sensor = a.other_sensor AND a.timestamp >= p.timestamp"""


def stuck_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Spells of an hour or more in which a sensor sends one and the same value."""
    return series.stuck_spells(common.valid(spark, tables))


def time_weighted_average(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly mean of each sensor, weighted by how long each reading stood."""
    return series.time_weighted_average(common.valid(spark, tables))


def outlier_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each outlying reading beside what the machine's other sensors last reported.

    Tells a faulty sensor from a disturbed machine.  The few columns needed are
    checkpointed once, as outliers and look-ups both read them.
    """
    valid = common.valid(spark, tables).where("units = catalog_units").where(is_number("value"))
    usable = valid.select(
        "sensor", "machine", "timestamp", "value", "units", "catalog_units", "mean", "stddev"
    ).checkpoint()
    return series.outlier_context(zscore_outliers(usable), usable, common.catalog(spark, tables))
