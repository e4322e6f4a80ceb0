"""Archive quality jobs: copies, retries, lateness, skew and bad labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.decode import decode_readings, record_digest, sensor_label
from millstream.functions.names import normalize_names
from millstream.operators import quality, sketch
from millstream.operators.stats import value_quantiles
from millstream.plans import common

R = common.READINGS_PREFIX_SQL

# Reference SQL (DuckDB, over tables registered under their names).
DUPLICATE_ENVELOPES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies
FROM envelopes GROUP BY key, value, topic, partition, "offset", timestamp, timestampType
HAVING count(*) > 1"""
RETRIED_RECORDS_SQL = """
WITH once AS (SELECT DISTINCT * FROM envelopes)
SELECT decode(key) AS key, decode(value) AS value, timestamp, min("offset") AS first_offset,
       count(DISTINCT (partition, "offset")) AS sends
FROM once GROUP BY key, value, timestamp HAVING count(DISTINCT (partition, "offset")) > 1"""
DEDUPLICATED_AVERAGE_SQL = f"""
WITH envelope_rows AS (
    SELECT DISTINCT key, value, timestamp, NULL AS topic, NULL AS partition, NULL AS "offset" FROM envelopes
), {common.DECODED_READINGS_SQL}
SELECT key || ' (' || units || ')' AS key, avg(value) AS value, count(*) AS n FROM readings GROUP BY 1"""
LATE_ARRIVALS_SQL = """
WITH marked AS (
    SELECT partition, "offset", timestamp,
           max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM envelopes
)
SELECT partition, "offset", timestamp, high_mark, epoch_ms(high_mark) - epoch_ms(timestamp) AS lag_ms
FROM marked WHERE timestamp < high_mark - INTERVAL 1 MINUTE"""
NULL_LABEL_ROWS_SQL = f"""{R}
SELECT CASE WHEN key IS NULL THEN 'no_key' ELSE 'no_units' END AS cause, count(*) AS n, count(value) AS n_values
FROM readings WHERE key IS NULL OR units IS NULL GROUP BY 1"""
CLOCK_SKEW_SQL = f"""{R},
skews AS (SELECT key, epoch_ms(timestamp) - time AS skew_ms FROM readings WHERE time IS NOT NULL)
SELECT key, count(*) AS n, min(skew_ms) AS min_skew_ms, max(skew_ms) AS max_skew_ms,
       count(*) FILTER (WHERE abs(skew_ms) > 60000) AS over_minute
FROM skews GROUP BY key"""
HOT_KEYS_SQL = """
WITH counts AS (SELECT decode(key) AS key, count(*) AS n FROM envelopes GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, key ASC NULLS FIRST) AS INTEGER) AS rank, key, n,
       n / (SELECT count(*) FROM envelopes) AS share
FROM counts ORDER BY n DESC, key ASC NULLS FIRST LIMIT 10"""
READING_RATE_SQL = """
SELECT decode(key) AS key,
       timezone('UTC', make_timestamp((epoch_us(timestamp) // 3600000000) * 3600000000)) AS hour_start,
       count(*) AS n
FROM envelopes GROUP BY 1, 2"""


def duplicate_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Topic positions stored more than once in the archive."""
    return quality.duplicate_envelopes(common.envelopes(spark, tables))


def retried_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records a producer sent more than once (same key, body and timestamp)."""
    return quality.retried_records(common.envelopes(spark, tables))


def deduplicated_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per label after dropping exact repeats and retried sends."""
    env = common.envelopes(spark, tables).withColumn("digest", record_digest())
    r = decode_readings(env, "digest").select(sensor_label("key", "units").alias("key"), "value", "timestamp", "digest")
    r = r.dropDuplicates(["timestamp", "digest"])
    return r.groupBy("key").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Records more than a minute behind the newest earlier record of their partition."""
    return quality.late_arrivals(common.envelopes(spark, tables))


def null_label_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Records in the NULL label group, by cause."""
    return quality.null_label_rows(common.readings(spark, tables))


def clock_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, the gap between envelope time and body time."""
    return quality.clock_skew(common.readings(spark, tables))


def hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest message keys with their share of records."""
    return quality.hot_keys(common.envelopes(spark, tables))


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys holding at least 1% of records, found with bounded-memory summaries."""
    return sketch.heavy_hitters(common.envelopes(spark, tables), share=0.01, error=0.0005)


def reading_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Records per key and UTC hour."""
    return quality.reading_rate(common.envelopes(spark, tables))


def approx_distinct_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct folded sensors per stated machine."""
    r = normalize_names(common.readings(spark, tables))
    r = r.where(F.col("machine").isNotNull() & F.col("sensor").isNotNull())
    return sketch.approx_distinct(r, ("machine",), "sensor", rsd=0.01, out="n_sensors")


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 99th percentile of readings per label."""
    r = common.readings(spark, tables).select(sensor_label("key", "units").alias("key"), "value")
    return value_quantiles(r)

