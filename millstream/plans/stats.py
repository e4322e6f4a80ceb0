"""Per-sensor statistics jobs over valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.operators import stats
from millstream.plans import common

# Readings before this instant train the per-sensor anomaly model.
ANOMALY_TRAIN_UNTIL = "2026-03-09 00:00:00+00:00"

C = common.CONFORMED_PREFIX_SQL
IN_UNIT_PREFIX_SQL = f"{C}, in_unit AS (SELECT * FROM valid WHERE units = catalog_units AND value IS NOT NULL AND NOT isnan(value))"

# Reference SQL (DuckDB, over tables registered under their names).
CATALOG_DRIFT_SQL = f"""{IN_UNIT_PREFIX_SQL}
SELECT sensor, avg(value) AS observed, any_value(mean) AS nominal,
       (avg(value) - any_value(mean)) / any_value(stddev) AS drift, count(*) AS n
FROM in_unit GROUP BY sensor"""
SENSOR_SPREAD_SQL = f"""{IN_UNIT_PREFIX_SQL}
SELECT sensor, stddev_samp(value) AS observed_stddev, any_value(stddev) AS nominal_stddev,
       stddev_samp(value) / any_value(stddev) AS ratio, count(*) AS n
FROM in_unit GROUP BY sensor"""
ZSCORE_OUTLIERS_SQL = f"""{IN_UNIT_PREFIX_SQL}
SELECT sensor, machine, timestamp, value, (value - mean) / stddev AS z
FROM in_unit WHERE abs((value - mean) / stddev) > 4"""
SENSOR_LATEST_SQL = f"""{C},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY timestamp DESC, time DESC NULLS LAST,
                                 value DESC NULLS LAST, machine DESC NULLS LAST, units DESC NULLS LAST) AS rn
    FROM valid
)
SELECT sensor, machine, timestamp, time, value, units FROM ranked WHERE rn = 1"""
REPORTING_GAPS_SQL = f"""{C},
stamps AS (SELECT DISTINCT sensor, timestamp FROM valid),
paired AS (
    SELECT sensor, lag(timestamp) OVER (PARTITION BY sensor ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end
    FROM stamps
)
SELECT sensor, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM paired WHERE gap_end - gap_start > INTERVAL 10 MINUTE"""
ANOMALY_MODEL_SQL = f"""{C},
rows AS (SELECT * FROM valid WHERE value IS NOT NULL AND NOT isnan(value)),
model AS (
    SELECT sensor, avg(value) AS mu, stddev_samp(value) AS sigma, count(*) AS n_train
    FROM rows WHERE timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY sensor
),
scored AS (
    SELECT r.sensor, r.timestamp, r.value, m.mu, m.sigma, (r.value - m.mu) / m.sigma AS z
    FROM rows r JOIN model m ON r.sensor = m.sensor
    WHERE r.timestamp >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND m.n_train >= 2 AND m.sigma > 0
)
SELECT * FROM scored WHERE abs(z) > 4"""
SENSOR_CORRELATION_SQL = f"""{C},
means AS (
    SELECT sensor, epoch_us(timestamp) // 60000000 AS minute,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS v
    FROM valid WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY sensor, minute
),
pairs AS (
    SELECT a.machine, a.sensor AS sensor_a, b.sensor AS sensor_b
    FROM sensors a JOIN sensors b ON a.machine = b.machine AND a.sensor < b.sensor
),
joined AS (
    SELECT p.machine, p.sensor_a, p.sensor_b, x.v AS va, y.v AS vb
    FROM pairs p JOIN means x ON x.sensor = p.sensor_a JOIN means y ON y.sensor = p.sensor_b AND y.minute = x.minute
)
SELECT machine, sensor_a, sensor_b, count(*) AS n_minutes,
       CASE WHEN min(va) = max(va) OR min(vb) = max(vb) THEN NULL ELSE corr(va, vb) END AS r
FROM joined GROUP BY machine, sensor_a, sensor_b HAVING count(*) >= 2"""


def catalog_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Observed against nominal mean per sensor, in nominal standard deviations."""
    return stats.catalog_drift(common.valid(spark, tables))


def sensor_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Observed against nominal standard deviation per sensor."""
    return stats.sensor_spread(common.valid(spark, tables))


def zscore_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Valid readings more than four nominal standard deviations out."""
    return stats.zscore_outliers(common.valid(spark, tables))


def sensor_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid reading of each sensor."""
    return stats.sensor_latest(common.valid(spark, tables))


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Silences over ten minutes between a sensor's successive valid readings."""
    return stats.reporting_gaps(common.valid(spark, tables))


def sigma_clipped_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Robust per-sensor mean by repeated three-sigma clipping."""
    return stats.sigma_clipped_mean(spark, common.valid(spark, tables))


def ewma_per_sensor(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted moving average of each sensor (alpha 0.2)."""
    return stats.ewma(common.valid(spark, tables), alpha=0.2)


def anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """Readings a per-sensor normal model, fitted on the first week, finds improbable."""
    return stats.anomaly_model(spark, common.valid(spark, tables), ANOMALY_TRAIN_UNTIL)


def sensor_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of per-minute means for sensor pairs on the same machine."""
    return stats.sensor_correlation(common.valid(spark, tables))
