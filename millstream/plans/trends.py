"""Trend jobs: lasting level shifts per sensor and window-mean forecasts per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.operators.trends import forecast_windows, level_shifts
from millstream.plans import common
from millstream.plans.windows import sliding_average

FIVE_MINUTES_US = 300_000_000
TEN_MINUTES_US = 600_000_000


def changepoint_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Instants where a sensor's hourly level shifts by a pooled sigma or more and stays."""
    return level_shifts(common.valid(spark, tables))


def forecast_window_mean(spark: SparkSession, tables: str) -> DataFrame:
    """The next three 10/5-minute window means of each label, by Holt's method."""
    return forecast_windows(sliding_average(spark, tables), FIVE_MINUTES_US, TEN_MINUTES_US)
