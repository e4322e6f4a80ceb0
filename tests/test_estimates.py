"""Jobs without exact result SQL, checked against brute-force versions.

Sketches are checked against exact counts within their stated error;
iterative and sequential statistics against a plain per-group loop over the
same valid readings.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millstream.functions.decode import sensor_label
from millstream.operators import series
from millstream.operators import stats as stats_operators
from millstream.operators.trends import level_shifts
from millstream.plans import common, quality, stats, trends, windows


@pytest.fixture(params=["tiny", "odd"])
def tables(request) -> str:
    """The generated tables and the small copy with nulls and repeats."""
    return request.getfixturevalue(request.param)


def _valid_numbers(spark, tables) -> pd.DataFrame:
    v = common.valid(spark, tables).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return v.select("sensor", "time", "value", F.unix_micros("timestamp").alias("us")).toPandas()


def test_approx_hot_keys_finds_every_heavy_key(spark, tables):
    env = common.envelopes(spark, tables)
    total = env.count()
    exact = {
        r["key"]: r["n"]
        for r in env.where(F.col("key").isNotNull())
        .groupBy(F.col("key").cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r["key"]: r["n_est"] for r in quality.approx_hot_keys(spark, tables).collect()}
    share, error = 0.01, 0.0005
    for key, n in exact.items():
        if n >= share * total:
            assert key in got, key
        if n < (share - 2 * error) * total:
            assert key not in got, key
    for key, est in got.items():
        assert exact[key] - error * total <= est <= exact[key]


def test_approx_distinct_sensors_close_to_exact(spark, tables):
    got = {r["machine"]: (r["n_sensors"], r["n"]) for r in quality.approx_distinct_sensors(spark, tables).collect()}
    r = common.readings(spark, tables).select(F.lower("machine").alias("machine"), F.lower("sensor").alias("sensor"))
    r = r.where(F.col("machine").isNotNull() & F.col("sensor").isNotNull())
    exact = {
        x["machine"]: (x["d"], x["n"])
        for x in r.groupBy("machine").agg(F.countDistinct("sensor").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for m, (d, n) in exact.items():
        assert got[m][1] == n
        assert abs(got[m][0] - d) <= max(1, 0.05 * d)


def test_approx_quantiles_within_rank_error(spark, tables):
    got = {r["key"]: r for r in quality.approx_value_quantiles(spark, tables).collect()}
    r = common.readings(spark, tables).select(sensor_label("key", "units").alias("key"), "value")
    rows = r.where(F.col("value").isNotNull() & ~F.isnan("value")).collect()
    by_key: dict = {}
    for x in rows:
        by_key.setdefault(x["key"], []).append(x["value"])
    assert set(got) == set(by_key)
    for key, vals in by_key.items():
        v = np.sort(np.array(vals))
        row = got[key]
        assert row["n"] == len(v)
        slack = math.ceil(len(v) / 10_000)
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            below = int(np.searchsorted(v, row[col], side="left"))
            upto = int(np.searchsorted(v, row[col], side="right"))
            target = max(1, math.ceil(q * len(v)))
            assert below + 1 - slack <= target <= upto + slack


def _clip(values: np.ndarray, k: float = 3.0):
    rounds = 0
    while True:
        rounds += 1
        m, s = values.mean(), values.std()
        keep = np.abs(values - m) <= k * s
        if keep.all():
            return m, s, len(values), rounds
        values = values[keep]


def test_sigma_clipped_mean_matches_a_plain_loop(spark, tables):
    got = {r["sensor"]: r for r in stats.sigma_clipped_mean(spark, tables).collect()}
    pdf = _valid_numbers(spark, tables)
    assert set(got) == set(pdf["sensor"].unique())
    for sensor, g in pdf.groupby("sensor"):
        m, s, n, rounds = _clip(g["value"].to_numpy())
        row = got[sensor]
        assert row["value"] == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert row["stddev"] == pytest.approx(s, rel=1e-6, abs=1e-9)
        assert (row["n"], row["rounds"]) == (n, rounds)


def test_ewma_matches_a_sequential_pass(spark, tables):
    got = {r["sensor"]: r for r in stats.ewma_per_sensor(spark, tables).collect()}
    pdf = _valid_numbers(spark, tables).dropna(subset=["time"])
    assert set(got) == set(pdf["sensor"].unique())
    for sensor, g in pdf.groupby("sensor"):
        g = g.sort_values(["time", "value"])
        e = None
        for x in g["value"]:
            e = x if e is None else 0.2 * x + 0.8 * e
        row = got[sensor]
        assert row["ewma"] == pytest.approx(e, rel=1e-9, abs=1e-9)
        assert row["n"] == len(g) and row["last_time"] == g["time"].max()


def test_level_shifts_are_found_where_they_were_placed(spark):
    # Made-up series with noise of one unit: hour, level and number of readings an hour.
    noise = np.random.default_rng(7)
    series = {
        "large": [(h, 1e8 + (100 if h >= 20 else 0), 30) for h in range(40)],
        "slow": [(h, 30 if h >= 12 else 10, 1) for h in range(24)],
        "steady": [(h, 10, 30) for h in range(40)],
        "spike": [(h, 10, 30) for h in range(40)],
    }
    rows = [
        (sensor, h * 3600 + k * 100, float(level + noise.normal()))
        for sensor, hours in series.items()
        for h, level, n in hours
        for k in range(n)
    ]
    rows.append(("spike", 20 * 3600 + 50, 60.0))
    readings = spark.createDataFrame(rows, "sensor string, s long, value double").select(
        "sensor", F.timestamp_seconds("s").alias("timestamp"), "value"
    )
    found = {r["sensor"]: r for r in level_shifts(readings).withColumn("s", F.unix_seconds("change_at")).collect()}
    assert {sensor: r["s"] // 3600 for sensor, r in found.items()} == {"large": 20, "slow": 12}
    assert found["large"]["shift"] == pytest.approx(100, abs=0.5)


def test_a_stuck_sensor_keeps_its_value(spark):
    rows = [("stuck", 0.1)] * 10 + [("moving", float(v)) for v in [*range(20), 1000]]
    means = stats_operators.sigma_clipped_mean(spark, spark.createDataFrame(rows, "sensor string, value double"))
    found = {r["sensor"]: (r["value"], r["n"], r["rounds"]) for r in means.collect()}
    assert found == {"stuck": (0.1, 10, 1), "moving": (9.5, 20, 2)}


def test_forecast_matches_holt_on_window_means(spark, tables):
    got = trends.forecast_window_mean(spark, tables).withColumn("ws", F.unix_micros("window_start")).collect()
    w = windows.sliding_average(spark, tables).withColumn("ws", F.unix_micros("window_start")).toPandas()
    w = w[w["value"].notna() & ~np.isnan(w["value"].astype(float))]
    want = {}
    for key, g in w.groupby(w["key"].fillna("<null>")):
        v = g.sort_values("ws")["value"].to_numpy()
        level, trend = v[0], 0.0
        for x in v[1:]:
            prev = level
            level = 0.5 * x + 0.5 * (level + trend)
            trend = 0.1 * (level - prev) + 0.9 * trend
        last = int(g["ws"].max())
        for step in (1, 2, 3):
            want[(key, step)] = (last + step * 300_000_000, level + step * trend, len(v))
    assert len(got) == len(want)
    for r in got:
        ws, f, n = want[(r["key"] if r["key"] is not None else "<null>", r["step"])]
        assert (r["ws"], r["n_windows"]) == (ws, n)
        assert r["forecast"] == pytest.approx(f, rel=1e-9, abs=1e-9)


def test_sensors_that_never_change_have_no_correlation(spark):
    # Made-up readings: the computed mean of three times 0.1 is not exactly 0.1.
    rows = [("press", s, minute, v) for minute, n in ((0, 3), (1, 1), (2, 1)) for s, v in (("a", 0.1), ("b", float(minute))) for _ in range(n)]
    valid = spark.createDataFrame(rows, "machine string, sensor string, minute int, value double")
    (pair,) = stats_operators.sensor_correlation(valid.withColumn("timestamp", F.timestamp_seconds(F.col("minute") * 60))).collect()
    assert (pair["sensor_a"], pair["sensor_b"], pair["n_minutes"], pair["r"]) == ("a", "b", 3, None)


def test_stuck_spells_deal_readings_before_they_group_them(spark, tiny):
    plan = series.stuck_spells(common.valid(spark, tiny))._jdf.queryExecution().sparkPlan().toString()
    first_deal = plan.rindex("REPARTITION_BY_NUM")
    assert "HashAggregate" not in plan[first_deal:]
