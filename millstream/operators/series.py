"""What each sensor reported over time: stuck spells, held levels and last known values.

A sensor may hold a third of all readings, so its history is never sorted in one
task.  Readings are first ordered inside short time buckets, and each bucket leaves
at most a few rows to be ordered along the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.encode import floor_div
from millstream.operators.aggregate import is_number
from millstream.session import bounded_broadcast, spread

HOUR_US = 3_600_000_000


def _bucket(ts: str, width_us: int) -> Column:
    return floor_div(F.unix_micros(ts), width_us)


def stuck_spells(valid: DataFrame, at_least_us: int = HOUR_US) -> DataFrame:
    """Spells of ``at_least_us`` or more in which a sensor repeats one value.

    A spell is a longest run of successive distinct timestamps that all carry the
    same single value.  Two values at one timestamp end the spell before it; silence
    doesn't.  NULL and NaN values are ignored.  Returns ``sensor, started, ended,
    value, n`` with ``n`` distinct timestamps.

    Runs are found inside buckets as wide as the shortest spell wanted.  A run with
    another run of its bucket on both sides is too short to count, so only the first
    and last run of each bucket are put together along the sensor's history.  Readings are
    dealt by bucket before anything is grouped, as nearly all timestamps differ.
    """
    readings = valid.where(is_number("value")).select(
        "sensor", _bucket("timestamp", at_least_us).alias("bucket"), "timestamp", "value"
    )
    stamps = (
        spread(readings, "sensor", "bucket")
        .groupBy("sensor", "bucket", "timestamp")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .select("sensor", "timestamp", "bucket", F.when(F.col("low") == F.col("high"), F.col("low")).alias("value"))
    )
    in_bucket = Window.partitionBy("sensor", "bucket").orderBy("timestamp")
    same = F.coalesce(F.col("value") == F.lag("value").over(in_bucket), F.lit(False))
    first = F.row_number().over(in_bucket) == 1
    marked = stamps.withColumn("turns", F.when(first | same, 0).otherwise(1))
    runs = (
        marked.withColumn("run", F.sum("turns").over(in_bucket))
        .groupBy("sensor", "bucket", "run")
        .agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    last_run = F.max("run").over(Window.partitionBy("sensor", "bucket"))
    outer = runs.withColumn("last_run", last_run).where((F.col("run") == 0) | (F.col("run") == F.col("last_run")))
    history = Window.partitionBy("sensor").orderBy("started")
    goes_on = (F.col("run") == 0) & F.coalesce(F.col("value") == F.lag("value").over(history), F.lit(False))
    spells = (
        spread(outer, "sensor")
        .withColumn("turns", F.when(goes_on, 0).otherwise(1))
        .withColumn("spell", F.sum("turns").over(history))
        .groupBy("sensor", "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.first("value").alias("value"),
            F.sum("n").alias("n"),
        )
    )
    long_enough = F.unix_micros("ended") - F.unix_micros("started") >= at_least_us
    return spells.where(F.col("value").isNotNull() & long_enough).select("sensor", "started", "ended", "value", "n")


def time_weighted_average(valid: DataFrame) -> DataFrame:
    """Mean per sensor and UTC hour, each level weighted by how long it held.

    The level at a timestamp is the mean of the distinct values there.  It holds until
    the sensor's next timestamp, also over hours without readings; the last one holds
    for no time.  NULL and NaN values and readings in another unit than the catalog's
    are left out.  Returns ``sensor, hour_start, value, covered, n``: the seconds of
    the hour that are covered and its distinct timestamps.
    """
    usable = valid.where((F.col("units") == F.col("catalog_units")) & is_number("value"))
    levels = (
        usable.groupBy("sensor", "timestamp")
        .agg(F.expr("avg(DISTINCT value)").alias("level"))
        .select("sensor", F.unix_micros("timestamp").alias("at"), _bucket("timestamp", HOUR_US).alias("hour"), "level")
    )
    held = F.lead("at").over(Window.partitionBy("sensor", "hour").orderBy("at")) - F.col("at")
    hours = (
        levels.withColumn("held", held)
        .groupBy("sensor", "hour")
        .agg(
            F.sum(F.col("level") * F.col("held")).alias("inside"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.max_by("level", "at").alias("last_level"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    history = Window.partitionBy("sensor").orderBy("hour")
    linked = hours.select(
        "*",
        F.lag("last_level").over(history).alias("level_before"),
        F.lead("hour").over(history).alias("next_hour"),
    )
    starts, ends = F.col("hour") * HOUR_US, (F.col("hour") + 1) * HOUR_US
    lead_in = F.when(F.col("level_before").isNotNull(), F.col("first_at") - starts).otherwise(0)
    lead_out = F.when(F.col("next_hour").isNotNull(), ends - F.col("last_at")).otherwise(0)

    def area(level: str, micros: Column) -> Column:
        return F.when(micros > 0, F.col(level) * micros).otherwise(0.0)

    reported = linked.select(
        "sensor",
        "hour",
        (F.coalesce("inside", F.lit(0.0)) + area("level_before", lead_in) + area("last_level", lead_out)).alias("area"),
        (F.col("last_at") - F.col("first_at") + lead_in + lead_out).alias("micros"),
        "n",
    ).where("micros > 0")
    silent = linked.where(F.col("next_hour") > F.col("hour") + 1).select(
        "sensor",
        F.explode(F.sequence(F.col("hour") + 1, F.col("next_hour") - 1)).alias("hour"),
        (F.col("last_level") * HOUR_US).alias("area"),
        F.lit(HOUR_US).alias("micros"),
        F.lit(0).cast("long").alias("n"),
    )
    return reported.unionByName(silent).select(
        "sensor",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        (F.col("area") / F.col("micros")).alias("value"),
        (F.col("micros") / 1_000_000).alias("covered"),
        "n",
    )


def latest_before(probes: DataFrame, readings: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """For each (sensor, timestamp) probe, the sensor's latest reading at or before it.

    Returns the distinct probes with ``found``, a struct of the reading's ``timestamp``
    and ``value``, or NULL if there is none.  Among several readings at one timestamp
    the largest value counts.
    """
    reading = F.struct("timestamp", "value")
    points = readings.groupBy("sensor", "timestamp").agg(F.max("value").alias("value"))
    rows = points.select("sensor", "timestamp", reading.alias("reading"), F.lit(False).alias("asked")).unionByName(
        probes.select("sensor", "timestamp").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    rows = rows.withColumn("bucket", _bucket("timestamp", bucket_us))
    # A reading at the very timestamp of a probe comes before it.
    in_bucket = Window.partitionBy("sensor", "bucket").orderBy("timestamp", "asked")
    near = rows.withColumn("near", F.last("reading", ignorenulls=True).over(in_bucket)).where("asked")
    earlier = Window.partitionBy("sensor").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("sensor", "bucket")
        .agg(F.max("reading").alias("newest"))
        .select("sensor", "bucket", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    )
    return near.join(carried, ["sensor", "bucket"]).select(
        "sensor", "timestamp", F.coalesce("near", "carried").alias("found")
    )


def outlier_context(outliers: DataFrame, usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """What the other sensors of the machine last reported at each outlying reading.

    ``outliers`` has ``sensor, timestamp, value, z`` and ``usable`` the readings to look
    up.  One row per distinct outlier and other catalog sensor on its machine, with that
    sensor's latest reading and how far it lies from its own catalog mean, in catalog
    standard deviations; NULLs if it had not reported yet.
    """
    one = catalog.select("sensor", "machine")
    other = catalog.select(
        F.col("sensor").alias("other_sensor"), "machine", F.col("mean").alias("_mean"), F.col("stddev").alias("_stddev")
    )
    neighbours = one.join(other, "machine").where(F.col("sensor") != F.col("other_sensor"))
    asked = (
        outliers.select("sensor", "timestamp", "value", "z")
        .distinct()
        .join(bounded_broadcast(neighbours), "sensor")
    )
    found = latest_before(asked.select(F.col("other_sensor").alias("sensor"), "timestamp"), usable)
    found = found.withColumnRenamed("sensor", "other_sensor")
    return asked.join(found, ["other_sensor", "timestamp"]).select(
        "machine",
        "sensor",
        "timestamp",
        "value",
        "z",
        "other_sensor",
        F.col("found.timestamp").alias("other_timestamp"),
        F.col("found.value").alias("other_value"),
        ((F.col("found.value") - F.col("_mean")) / F.col("_stddev")).alias("other_z"),
    )
