"""Level shifts and forecasts over per-sensor aggregate series.

Both start from a partial aggregate per sensor (or label) and time bucket, so
their input is bounded by the time span and the number of series, however
many raw readings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.encode import floor_div
from millstream.operators.aggregate import is_number


def level_shifts(
    valid: DataFrame,
    bucket_minutes: int = 60,
    span: int = 6,
    min_effect: float = 1.0,
    min_certainty: float = 4.0,
) -> DataFrame:
    """Instants where a sensor's level shifts and stays shifted.

    Readings are summarised per sensor and time bucket (count, mean,
    variance).  At every bucket boundary the ``span`` buckets before and the
    ``span`` buckets from it on are pooled; the effect is the difference of
    the two means in units of their pooled standard deviation.  A boundary
    is reported where the effect is at least ``min_effect``, the difference is
    at least ``min_certainty`` standard errors (so few readings need a larger
    shift), and no boundary within ``span`` buckets has a larger effect.  A
    lasting shift thus gives one instant and an isolated spike, diluted by the
    pooling, gives none.

    Bucket means are taken relative to the sensor's own level before they are
    squared, so small shifts of large values keep their precision.
    """
    width_us = bucket_minutes * 60_000_000
    rows = valid.where(is_number("value"))
    buckets = rows.groupBy("sensor", floor_div(F.unix_micros("timestamp"), width_us).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("var")
    )
    level = F.avg("mean").over(Window.partitionBy("sensor"))
    relative = buckets.withColumn("level", level).select(
        "sensor",
        "b",
        "level",
        "n",
        (F.col("n") * (F.col("mean") - F.col("level"))).alias("s"),
        (F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("level"), 2))).alias("ss"),
    )
    order = Window.partitionBy("sensor").orderBy("b")
    before = order.rowsBetween(-span, -1)
    after = order.rowsBetween(0, span - 1)
    sides = relative.select(
        "sensor",
        "b",
        "level",
        *[F.sum(c).over(before).alias(f"{c}_0") for c in ("n", "s", "ss")],
        *[F.sum(c).over(after).alias(f"{c}_1") for c in ("n", "s", "ss")],
    ).where(F.col("n_0") > 0)
    m0 = F.col("s_0") / F.col("n_0")
    m1 = F.col("s_1") / F.col("n_1")
    var0 = F.greatest(F.col("ss_0") / F.col("n_0") - m0 * m0, F.lit(0.0))
    var1 = F.greatest(F.col("ss_1") / F.col("n_1") - m1 * m1, F.lit(0.0))
    pooled = F.sqrt((F.col("n_0") * var0 + F.col("n_1") * var1) / (F.col("n_0") + F.col("n_1")))
    effect = F.abs(m1 - m0) / F.nullif(pooled, F.lit(0.0))
    error = F.sqrt(1 / F.col("n_0") + 1 / F.col("n_1"))
    scored = sides.select(
        "sensor",
        "b",
        (F.col("level") + m0).alias("mean_before"),
        (F.col("level") + m1).alias("mean_after"),
        F.when(effect >= F.lit(min_certainty) * error, effect).alias("effect"),
    )
    around = Window.partitionBy("sensor").orderBy("b").rowsBetween(-span, span)
    peaks = scored.withColumn("_peak", F.max("effect").over(around))
    found = peaks.where((F.col("effect") >= min_effect) & (F.col("effect") == F.col("_peak")))
    return found.select(
        "sensor",
        F.timestamp_micros(F.col("b") * F.lit(width_us)).alias("change_at"),
        "mean_before",
        "mean_after",
        (F.col("mean_after") - F.col("mean_before")).alias("shift"),
        "effect",
    )


def _identity() -> Column:
    one, zero = F.lit(1.0), F.lit(0.0)
    return F.struct(
        one.alias("a11"), zero.alias("a12"), zero.alias("a21"), one.alias("a22"), zero.alias("c1"), zero.alias("c2")
    )


def _then(b11: Column, b12: Column, b21: Column, b22: Column, d1: Column, d2: Column, acc: Column) -> Column:
    """The affine map ``acc`` followed by ``s -> B s + d``, as one map."""
    return F.struct(
        (b11 * acc["a11"] + b12 * acc["a21"]).alias("a11"),
        (b11 * acc["a12"] + b12 * acc["a22"]).alias("a12"),
        (b21 * acc["a11"] + b22 * acc["a21"]).alias("a21"),
        (b21 * acc["a12"] + b22 * acc["a22"]).alias("a22"),
        (b11 * acc["c1"] + b12 * acc["c2"] + d1).alias("c1"),
        (b21 * acc["c1"] + b22 * acc["c2"] + d2).alias("c2"),
    )


def forecast_windows(
    windows: DataFrame,
    slide_us: int,
    size_us: int,
    horizon: int = 3,
    alpha: float = 0.5,
    beta: float = 0.1,
    bucket_us: int = 86_400_000_000,
) -> DataFrame:
    """Forecast each key's next ``horizon`` window means with Holt's linear method.

    ``windows`` holds ``window_start, key, value``; NULL and NaN means are
    skipped.  One Holt step maps the state ``(level, trend)`` affinely:
    ``s -> M s + u x`` with ``M = [[1-a, 1-a], [-a*b, 1-a*b]]`` and
    ``u = (a, a*b)``.  Starting from ``(x1, 0)`` and stepping through every
    mean, the first included, gives the usual initialisation.  The means of
    each day fold into one affine map (a bounded, sorted list per key and
    day), and the day maps are composed in order per key, so no key's whole
    series is ever gathered and everything stays in JVM expressions.
    """
    a, ab = alpha, alpha * beta
    m11, m12, m21, m22 = (F.lit(v) for v in (1.0 - a, 1.0 - a, -ab, 1.0 - ab))
    series = windows.where(is_number("value")).select(
        "key", F.unix_micros("window_start").alias("ws"), "value", floor_div(F.unix_micros("window_start"), bucket_us).alias("_d")
    )
    days = series.groupBy("key", "_d").agg(
        F.array_sort(F.collect_list(F.struct("ws", "value"))).alias("_pts"),
        F.min_by("value", "ws").alias("_first"),
        F.max("ws").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    day_maps = days.select(
        "key",
        "_d",
        "_first",
        "_last",
        "_n",
        F.aggregate(
            "_pts",
            _identity(),
            lambda acc, p: _then(m11, m12, m21, m22, F.lit(a) * p["value"], F.lit(ab) * p["value"], acc),
        ).alias("_map"),
    )
    per_key = day_maps.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("_d", "_map"))).alias("_maps"),
        F.min_by("_first", "_d").alias("_x1"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("n_windows"),
    )
    total = F.aggregate(
        "_maps",
        _identity(),
        lambda acc, d: _then(
            d["_map"]["a11"], d["_map"]["a12"], d["_map"]["a21"], d["_map"]["a22"], d["_map"]["c1"], d["_map"]["c2"], acc
        ),
    )
    state = per_key.select("key", "_x1", "_last", "n_windows", total.alias("_t"))
    level = F.col("_t.a11") * F.col("_x1") + F.col("_t.c1")
    trend = F.col("_t.a21") * F.col("_x1") + F.col("_t.c2")
    fitted = state.select("key", "_last", "n_windows", level.alias("level"), trend.alias("trend"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ws = F.col("_last") + F.col("step").cast("long") * F.lit(slide_us)
    return steps.select(
        "key",
        F.col("step").cast("int").alias("step"),
        F.timestamp_micros(ws).alias("window_start"),
        F.timestamp_micros(ws + F.lit(size_us)).alias("window_end"),
        (F.col("level") + F.col("step") * F.col("trend")).alias("forecast"),
        "level",
        "trend",
        "n_windows",
    )
