"""Per-sensor statistics over valid readings.

Readings are heavily skewed (one sensor may hold a third of all rows), so
nothing here gathers a sensor's rows into one task: statistics are partial
aggregates, ordered recurrences are split into bounded time buckets, and the
iterative clipping keeps its rows distributed between rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.functions.encode import floor_div
from millstream.operators.aggregate import is_number
from millstream.session import bounded_broadcast, run_folder, spread


def catalog_drift(valid: DataFrame) -> DataFrame:
    """Observed mean against the nominal mean, in nominal standard deviations.

    Uses valid readings in the catalog's unit with a numeric value; needs
    ``catalog_units``, ``mean`` and ``stddev`` from ``conform``.
    """
    rows = valid.where((F.col("units") == F.col("catalog_units")) & is_number("value"))
    g = rows.groupBy("sensor").agg(
        F.avg("value").alias("observed"),
        F.first("mean").alias("nominal"),
        F.first("stddev").alias("_sd"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        "sensor", "observed", "nominal", ((F.col("observed") - F.col("nominal")) / F.col("_sd")).alias("drift"), "n"
    )


def sensor_spread(valid: DataFrame) -> DataFrame:
    """Sample standard deviation of each sensor's readings beside the nominal one."""
    rows = valid.where((F.col("units") == F.col("catalog_units")) & is_number("value"))
    g = rows.groupBy("sensor").agg(
        F.stddev_samp("value").alias("observed_stddev"),
        F.first("stddev").alias("nominal_stddev"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(
        "sensor",
        "observed_stddev",
        "nominal_stddev",
        (F.col("observed_stddev") / F.col("nominal_stddev")).alias("ratio"),
        "n",
    )


def zscore_outliers(valid: DataFrame, limit: float = 4.0) -> DataFrame:
    """Readings more than ``limit`` nominal standard deviations from the nominal mean."""
    rows = valid.where((F.col("units") == F.col("catalog_units")) & is_number("value"))
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return rows.select("sensor", "machine", "timestamp", "value", z.alias("z")).where(
        F.abs(F.col("z")) > limit
    )


def sensor_latest(valid: DataFrame) -> DataFrame:
    """Each sensor's latest reading by envelope time.

    Ties go to the larger body time, then the larger value (NULL lowest, NaN
    highest).  A max over a struct is a partial aggregate, so no sensor's
    rows are gathered in one place.
    """
    latest = F.max(F.struct("timestamp", "time", "value", "machine", "units")).alias("r")
    g = valid.groupBy("sensor").agg(latest)
    return g.select("sensor", "r.machine", "r.timestamp", "r.time", "r.value", "r.units")


def reporting_gaps(valid: DataFrame, longer_than_ms: int = 600_000) -> DataFrame:
    """Silences longer than ``longer_than_ms`` between successive readings of a sensor.

    Two successive distinct timestamps inside one bucket of that width are
    never further apart than the width, so every such gap runs from the last
    timestamp of a non-empty bucket to the first of the next.  Only one row
    per sensor and bucket (a partial min/max aggregate) reaches the window.
    """
    width_us = longer_than_ms * 1000
    buckets = valid.groupBy("sensor", floor_div(F.unix_micros("timestamp"), width_us).alias("b")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    w = Window.partitionBy("sensor").orderBy("b")
    gaps = buckets.select(
        "sensor",
        F.lag("last_ts").over(w).alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    )
    gap_ms = F.unix_millis("gap_end") - F.unix_millis("gap_start")
    exact = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(width_us)
    return gaps.where(F.col("gap_start").isNotNull() & exact).select(
        "sensor", "gap_start", "gap_end", gap_ms.alias("gap_ms")
    )


def ewma(
    valid: DataFrame, alpha: float = 0.2, bucket_ms: int = 60_000
) -> DataFrame:
    """Exponentially weighted moving average per sensor, in (time, value) order.

    ``e1 = v1`` and ``ek = alpha*vk + (1-alpha)*e(k-1)``, so the last value is
    ``(1-alpha)**n * v1 + sum_k alpha*(1-alpha)**r_k * v_k`` with ``r_k`` the
    number of readings after ``k``.  The sum is built in two levels so no
    sensor is sorted in a single task: readings are ranked inside bounded
    time buckets and folded into one weighted partial sum per bucket; the
    small per-bucket table then discounts each bucket by the readings of
    the later buckets.
    """
    keep = 1.0 - alpha
    rows = valid.where(F.col("time").isNotNull() & is_number("value")).select(
        "sensor", "time", "value", floor_div("time", bucket_ms).alias("_b")
    )
    in_bucket = Window.partitionBy("sensor", "_b").orderBy("time", "value")
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(
        "sensor",
        "_b",
        "time",
        "value",
        (F.count(F.lit(1)).over(whole_bucket) - F.row_number().over(in_bucket)).alias("_r"),
    )
    buckets = ranked.groupBy("sensor", "_b").agg(
        F.sum(F.lit(alpha) * F.pow(F.lit(keep), F.col("_r")) * F.col("value")).alias("_part"),
        F.min_by("value", F.struct("time", "value")).alias("_first"),
        F.max("time").alias("_last"),
        F.count(F.lit(1)).alias("_m"),
    )
    later = Window.partitionBy("sensor").orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = F.coalesce(F.sum("_m").over(later), F.lit(0))
    weighted = buckets.select(
        "sensor", "_b", "_first", "_last", "_m", (F.pow(F.lit(keep), after) * F.col("_part")).alias("_w")
    )
    g = weighted.groupBy("sensor").agg(
        F.sum("_w").alias("_tail"),
        F.min_by("_first", "_b").alias("_first"),
        F.max("_last").alias("last_time"),
        F.sum("_m").alias("n"),
    )
    value = F.pow(F.lit(keep), F.col("n")) * F.col("_first") + F.col("_tail")
    return g.select("sensor", value.alias("ewma"), "last_time", "n")


def _centre_and_spread(v: Column, mean: str, sigma: str) -> tuple[Column, Column]:
    """Mean and population sigma; exactly the value and 0 where all values are equal.

    A computed mean can be off by a last bit, which would put every reading of
    a stuck sensor beyond zero sigmas.
    """
    same = F.min(v) == F.max(v)
    return (
        F.when(same, F.min(v)).otherwise(F.avg(v)).alias(mean),
        F.when(same, F.lit(0.0)).otherwise(F.stddev_pop(v)).alias(sigma),
    )


def sigma_clipped_mean(
    spark: SparkSession, valid: DataFrame, k: float = 3.0
) -> DataFrame:
    """Robust mean per sensor: drop values beyond ``k`` population sigmas until none drop.

    The numeric readings are checkpointed once.  After that, each round is one
    pass over them joined with a small per-sensor state: the bounds of all
    earlier rounds and the current mean and sigma.  A reading is still kept
    while no earlier bound dropped it, so the kept set is never written out
    again.  A sensor is final after the first round that drops nothing;
    ``rounds`` counts that round too.  Every other round drops a reading, so
    the rounds end by themselves.  Only the per-sensor state is checkpointed
    each round, which keeps lineage short.
    """
    rows = valid.where(is_number("value")).select("sensor", "value").checkpoint()
    no_bounds = F.array().cast("array<struct<m:double,s:double>>")
    state = (
        rows.groupBy("sensor")
        .agg(*_centre_and_spread(F.col("value"), "m", "s"), F.count(F.lit(1)).alias("n"))
        .select("sensor", no_bounds.alias("past"), "m", "s", "n")
        .checkpoint()
    )
    v = F.col("value")

    def beyond(m: Column, sd: Column) -> Column:
        return F.abs(v - m) > F.lit(k) * sd

    done: list[DataFrame] = []
    for rnd in count(1):
        joined = rows.join(bounded_broadcast(state), "sensor").where(
            F.forall("past", lambda b: ~beyond(b["m"], b["s"]))
        )
        kept = F.when(~beyond(F.col("m"), F.col("s")), v)
        summary = (
            joined.groupBy("sensor")
            .agg(
                F.first("past").alias("past"),
                F.first("m").alias("m"),
                F.first("s").alias("s"),
                F.first("n").alias("n"),
                F.count(F.when(beyond(F.col("m"), F.col("s")), 1)).alias("dropped"),
                *_centre_and_spread(kept, "m2", "s2"),
                F.count(kept).alias("n2"),
            )
            .checkpoint()
        )
        done.append(
            summary.where(F.col("dropped") == 0).select(
                "sensor",
                F.col("m").alias("value"),
                F.col("s").alias("stddev"),
                "n",
                F.lit(rnd).alias("rounds"),
            )
        )
        active = summary.where(F.col("dropped") > 0)
        if active.isEmpty():
            break
        state = active.select(
            "sensor",
            F.concat("past", F.array(F.struct("m", "s"))).alias("past"),
            F.col("m2").alias("m"),
            F.col("s2").alias("s"),
            F.col("n2").alias("n"),
        )
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def fit_normal_model(train: DataFrame) -> DataFrame:
    """Per-sensor ``mu`` (mean) and ``sigma`` (sample standard deviation)."""
    return train.groupBy("sensor").agg(
        F.avg("value").alias("mu"),
        F.stddev_samp("value").alias("sigma"),
        F.count(F.lit(1)).alias("n_train"),
    )


def anomaly_model(
    spark: SparkSession,
    valid: DataFrame,
    train_until: str,
    limit: float = 4.0,
    model_path: str | None = None,
) -> DataFrame:
    """Fit a normal model per sensor before ``train_until`` and flag later outliers.

    The model is written to ``model_path`` (a fresh folder under the shared
    folder by default) and scoring reads it back, so a model can be reviewed,
    reused and scored against new data without refitting.  Sensors need at
    least two training readings and a positive sigma to be scored.
    """
    rows = valid.where(is_number("value"))
    cut = F.lit(train_until).cast("timestamp")
    path = model_path or run_folder(spark, "anomaly_model") + "/model"
    fit_normal_model(rows.where(F.col("timestamp") < cut)).write.mode("overwrite").parquet(path)
    model = spark.read.parquet(path).where((F.col("n_train") >= 2) & (F.col("sigma") > 0))
    later = rows.where(F.col("timestamp") >= cut)
    scored = later.join(bounded_broadcast(model), "sensor", "inner").withColumn(
        "z", (F.col("value") - F.col("mu")) / F.col("sigma")
    )
    return scored.where(F.abs(F.col("z")) > limit).select("sensor", "timestamp", "value", "mu", "sigma", "z")


def sensor_correlation(valid: DataFrame) -> DataFrame:
    """Pearson correlation of per-minute means for each sensor pair on a machine.

    Readings are dealt once by machine and minute, where all means that can meet lie
    together.  ``r`` is NULL when either series is constant over the shared minutes.
    """
    minute = floor_div(F.unix_micros("timestamp"), 60_000_000)
    readings = valid.where(is_number("value")).select("machine", minute.alias("minute"), "sensor", "value")
    # A computed mean of equal values can be off by a last bit, which would make a constant series vary.
    mean = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value"))
    means = spread(readings, "machine", "minute").groupBy("machine", "minute", "sensor").agg(mean.alias("v"))
    left = means.select("machine", "minute", F.col("sensor").alias("sensor_a"), F.col("v").alias("va"))
    right = means.select("machine", "minute", F.col("sensor").alias("sensor_b"), F.col("v").alias("vb"))
    g = (
        left.join(right, ["machine", "minute"])
        .where(F.col("sensor_a") < F.col("sensor_b"))
        .groupBy("machine", "sensor_a", "sensor_b")
        .agg(
            F.count(F.lit(1)).alias("n_minutes"),
            F.covar_pop("va", "vb").alias("_both"),
            (F.stddev_pop("va") * F.stddev_pop("vb")).alias("_apart"),
            ((F.min("va") == F.max("va")) | (F.min("vb") == F.max("vb"))).alias("_constant"),
        )
    )
    r = F.when(~F.col("_constant"), F.try_divide("_both", "_apart"))
    return g.where(F.col("n_minutes") >= 2).select("machine", "sensor_a", "sensor_b", "n_minutes", r.alias("r"))


def value_quantiles(
    readings: DataFrame, keys: tuple[str, ...] = ("key",), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 99th percentile per group, with the exact count.

    ``percentile_approx`` keeps a bounded summary per group and merges them;
    the rank error is at most ``n / accuracy``.
    """
    rows = readings.where(is_number("value"))
    q = F.percentile_approx("value", [0.5, 0.99], accuracy)
    g = rows.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return g.select(*keys, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "n")
