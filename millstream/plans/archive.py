"""Loading the raw topic archive into a clean store with one partition per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.decode import decode_readings, record_digest, with_label
from millstream.operators.aggregate import utc_day
from millstream.operators.catalog import conform
from millstream.plans import common
from millstream.session import run_folder

_TEXTS = "key string, sensor string, machine string, units string, time long, value double, label string"
STORED_READINGS = f"timestamp timestamp, {_TEXTS}, mean double, stddev double, plant string, reason string, copies long"
LEDGER = "records long, repeats long, rejected long, loaded long, day date"

# Reference SQL (DuckDB) for the ledger.
DAILY_ARCHIVE_LOAD_SQL = f"""
WITH envelope_rows AS (
    SELECT DISTINCT key, value, timestamp, NULL AS topic, NULL AS partition, NULL AS "offset" FROM envelopes
), {common.DECODED_READINGS_SQL}, {common.CONFORMED_SQL},
judged AS (
    SELECT timezone('UTC', timestamp)::DATE AS day, count(reason) AS rejected, count(*) - count(reason) AS loaded
    FROM tagged GROUP BY day
),
received AS (SELECT timezone('UTC', timestamp)::DATE AS day, count(*) AS records FROM envelopes GROUP BY day)
SELECT day, records, records - rejected - loaded AS repeats, rejected, loaded FROM received JOIN judged USING (day)"""


def replace_days(rows: DataFrame, path: str) -> None:
    """Write ``rows`` so that only the days they hold are replaced."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def load_days(
    envelopes: DataFrame, catalog: DataFrame, folder: str, days: Collection[dt.date] | None = None
) -> None:
    """Load all days, or those in ``days``, replacing what the store had of them.

    Records equal in key, body and timestamp are one reading, kept once with its number
    of ``copies``.  A day's valid and rejected readings share its partition: they are
    replaced in one commit, so neither side can go stale.  The ledger is counted from
    what was stored.
    """
    spark, day = envelopes.sparkSession, utc_day("timestamp")
    if days is not None:
        envelopes = envelopes.where(day.isin(list(days)))
    digested = decode_readings(envelopes.withColumn("digest", record_digest()), "digest")
    judged = conform(with_label(digested), catalog)
    columns = [*(c for c in common.CONFORMED_COLUMNS if c != "timestamp"), "reason"]
    once = judged.groupBy("timestamp", "digest").agg(
        F.first(F.struct(*columns)).alias("reading"), F.count(F.lit(1)).alias("copies")
    )
    stored = once.select("timestamp", "reading.*", "copies", day.alias("day"))
    replace_days(stored.hint("rebalance", "day"), f"{folder}/readings")

    loaded = _stored(spark, folder)
    if days is not None:
        loaded = loaded.where(F.col("day").isin(list(days)))
    ledger = loaded.groupBy("day").agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count("reason").alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
    )
    replace_days(ledger.coalesce(1), f"{folder}/ledger")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{STORED_READINGS}, day date").parquet(f"{folder}/readings")


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The store: every valid reading once, with its catalog values and ``day``."""
    return _stored(spark, folder).where("reason IS NULL").select(*common.CONFORMED_COLUMNS, "day")


def quarantined_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected reading once, with the reason and ``day``."""
    return _stored(spark, folder).where("reason IS NOT NULL").select(*common.REJECTED_COLUMNS, "day")


def day_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded day: records received, repeats, rejected and loaded readings."""
    ledger = spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
    return ledger.select("day", "records", "repeats", "rejected", "loaded")


def daily_archive_load(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load the whole archive by day and return the ledger that accounts for every record."""
    folder = folder or run_folder(spark, "daily_archive_load")
    load_days(common.envelopes(spark, tables), common.catalog(spark, tables), folder)
    return day_ledger(spark, folder)
