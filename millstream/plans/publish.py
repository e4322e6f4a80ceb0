"""Publish jobs: stamp, round, key and encode readings, then write records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.functions.decode import decode_readings, with_label
from millstream.functions.encode import encode_reading, epoch_millis, message_key, round_value, to_envelopes
from millstream.operators.quality import count_differences
from millstream.plans import common
from millstream.session import run_folder
from millstream.sources.topic import read_envelopes, write_envelopes
from millstream.streaming.jobs import clean_envelopes

# Reference SQL (DuckDB, over tables registered under their names).
EPOCH_MILLIS_SQL = "SELECT sensor, taken, (epoch_us(taken) + 500) // 1000 AS time FROM samples"
MESSAGE_KEY_SQL = r"SELECT sensor, encode(regexp_replace(sensor, '[^\x00-\x7F]', '', 'g')) AS key FROM samples"
# The rounded magnitude is k/1000 or (k+1)/1000 with k = floor(|value|*1000).
# It rounds up when |value| is at or above the double nearest the midpoint
# (k + 0.5)/1000: a value equal to that double has the midpoint as its
# shortest decimal form, a tie, which goes away from zero.  Magnitudes of
# 1e17 and more are whole numbers and stay as they are.
VALUE_ROUND_SQL = """
WITH d AS (
    SELECT sensor, value, abs(value) AS a, sign(value) AS sg FROM samples
),
k AS (
    SELECT *, CASE WHEN a < 1e17 THEN TRY_CAST(floor(a * 1000) AS DECIMAL(38, 0)) END AS k FROM d
)
SELECT sensor, value,
       CASE WHEN value IS NULL OR isnan(value) OR isinf(value) OR a >= 1e17 THEN value
            ELSE sg * CAST((k + CASE WHEN a >= CAST((k + 0.5) / 1000 AS DOUBLE) THEN 1 ELSE 0 END)
                           / 1000 AS DOUBLE) END AS rounded
FROM k"""

_SAMPLE_KEY = r"regexp_replace(s.sensor, '[^\x00-\x7F]', '', 'g')"
PUBLISH_ROUNDTRIP_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS i FROM samples),
rounded AS (SELECT DISTINCT value, rounded FROM ({VALUE_ROUND_SQL}))
SELECT {_SAMPLE_KEY} AS key, s.sensor, s.machine, s.units, (epoch_us(s.taken) + 500) // 1000 AS time,
       r.rounded AS value, timezone('UTC', make_timestamp((epoch_us(s.taken) + 500) // 1000 * 1000)) AS timestamp,
       {_SAMPLE_KEY} || ' (' || s.units || ')' AS label
FROM numbered s LEFT JOIN rounded r ON r.value IS NOT DISTINCT FROM s.value"""


def sample_epoch_millis(spark: SparkSession, tables: str) -> DataFrame:
    """Each gateway sample's instant as the nearest epoch millisecond."""
    s = common.samples(spark, tables)
    return s.select("sensor", "taken", epoch_millis("taken").alias("time"))


def value_round(spark: SparkSession, tables: str) -> DataFrame:
    """Each gateway measurement beside its three-decimal published value."""
    s = common.samples(spark, tables)
    return s.select("sensor", "value", round_value("value").alias("rounded"))


def sample_message_key(spark: SparkSession, tables: str) -> DataFrame:
    """The ASCII message key of each sample's sensor name."""
    s = common.samples(spark, tables)
    return s.select("sensor", message_key("sensor").alias("key"))


def _sample_readings(samples: DataFrame) -> DataFrame:
    """Samples shaped as readings: stamped in milliseconds and rounded."""
    return samples.select(
        "sensor",
        "machine",
        "units",
        epoch_millis("taken").alias("time"),
        round_value("value").alias("value"),
    )


def payload_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each sample as its JSON reading body."""
    r = _sample_readings(common.samples(spark, tables))
    return r.select("sensor", encode_reading().alias("body"))


def sample_envelopes(samples: DataFrame) -> DataFrame:
    """Samples as keyed records: key, JSON body and the reading's instant."""
    return to_envelopes(_sample_readings(samples))


def publish_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every sample as a keyed record and publish it to an envelope folder.

    The write commits only when all tasks succeeded; the published records
    are read back from the folder, which confirms what landed.
    """
    out = run_folder(spark, "publish_samples") + "/envelopes"
    write_envelopes(sample_envelopes(common.samples(spark, tables)), out)
    return spark.read.parquet(out).select("key", "value", "timestamp")


def publish_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every sample, read the records back and decode them.

    The result shows what a reader of the topic gets: the samples' texts unchanged, with
    the published time stamps and rounded values.
    """
    out = run_folder(spark, "publish_roundtrip") + "/envelopes"
    write_envelopes(sample_envelopes(common.samples(spark, tables)), out)
    return with_label(decode_readings(read_envelopes(spark, out)))


def conformed_republish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish valid, conformed readings to a clean envelope folder and read them back."""
    out = run_folder(spark, "conformed_republish") + "/envelopes"
    write_envelopes(clean_envelopes(common.envelopes(spark, tables), common.catalog(spark, tables)), out)
    return read_envelopes(spark, out).select("key", "value", "timestamp")


def clean_topic_audit(published: DataFrame, archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records that a clean topic lost or holds too often, measured by the raw archive.

    Compares what ``published`` holds with what republishing the whole ``archive`` gives.
    Records are the same if their timestamp and decoded fields are, however they are spelt.
    """
    expected, found = (decode_readings(side).drop("key") for side in (clean_envelopes(archive, catalog), published))
    return count_differences(expected, found).select(
        "timestamp", "sensor", "machine", "units", "time", "value", "expected", "found"
    )
