"""Aggregates: grouped means, time windows and summaries of windows.

All are hash aggregates with a partial (map-side) step, so a hot label is
pre-aggregated in every task before the shuffle.  ``avg`` skips NULLs,
returns NULL for a group of only NULLs and NaN if any value is NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.encode import floor_div


def average_by(
    df: DataFrame, keys: tuple[str, ...] = ("key",), value: str = "value", out: str = "value"
) -> DataFrame:
    """Unrounded mean of ``value`` per group; every row weighs once."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def with_lateness(df: DataFrame, time_col: str = "timestamp", delay: str = "1 minute") -> DataFrame:
    """Allow ``delay`` of event-time lateness (a watermark) on a stream.

    It drops late rows and frees window state in append and update mode only.
    """
    return df.withWatermark(time_col, delay)


def window_column(time_col: str, size: str, slide: str | None = None) -> Column:
    """Half-open, epoch-aligned windows; a row falls in size / slide of them."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def windowed_average(
    df: DataFrame,
    size: str = "10 minutes",
    slide: str | None = "5 minutes",
    time_col: str = "timestamp",
    keys: tuple[str, ...] = ("key",),
    value: str = "value",
    out: str = "value",
    with_count: bool = False,
) -> DataFrame:
    """Mean per key in sliding (or, with ``slide=None``, tumbling) windows.

    Returns ``window_start, window_end, *keys, out`` (plus ``n`` rows when
    ``with_count``).  Rows multiply by ``size / slide`` before the partial
    aggregate.
    """
    aggs = [F.avg(value).alias(out)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    grouped = df.groupBy(window_column(time_col, size, slide).alias("window"), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *[a for a in [out, "n"] if a in grouped.columns],
    )


def window_counts(
    df: DataFrame,
    size: str = "10 minutes",
    slide: str | None = "5 minutes",
    time_col: str = "timestamp",
    keys: tuple[str, ...] = ("key",),
    value: str = "value",
) -> DataFrame:
    """Rows (``n``) and non-NULL values (``n_values``) per key and window."""
    grouped = df.groupBy(window_column(time_col, size, slide).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("n_values")
    )
    return grouped.select(F.col("window.start").alias("window_start"), *keys, "n", "n_values")


def average_of_windows(
    windows: DataFrame, keys: tuple[str, ...] = ("key",), value: str = "value", out: str = "value"
) -> DataFrame:
    """Unweighted mean of window means per key: each window counts once."""
    return windows.groupBy(*keys).agg(F.avg(value).alias(out))


def hour_start(ts: str = "timestamp") -> Column:
    """Start of the whole UTC hour holding ``ts`` (independent of session zone)."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(F.col(ts)), 3600) * F.lit(3600))


def utc_day(ts: str = "timestamp") -> Column:
    """UTC calendar date of ``ts`` (independent of session zone)."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(F.col(ts)), 86400).cast("int"))


def is_number(value: str = "value") -> Column:
    """Non-NULL and not NaN."""
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))
