"""Replaying small archives, reloading days, and spells and levels across hours.

All readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from millstream.plans import archive, common, conform, late_windows, series
from millstream.schemas import ENVELOPE_SCHEMA
from tests.conftest import assert_matches_sql

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _record(offset: int, minute: float, value: float | None, units: str | None = "kg", partition: int = 0):
    body = {"sensor": "Mass", "machine": "press", "units": units, "time": 1, "value": value}
    at = T0 + dt.timedelta(minutes=minute)
    return (b"mass", json.dumps(body).encode(), "t", partition, offset, at, 0)


def _tables(spark, folder, rows) -> str:
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/e")
    sensors = [("mass", "press", "kg", 10.0, 1.0, "p1"), ("speed", "press", "rpm", 5.0, 1.0, "p1")]
    names = "sensor string, machine string, units string, mean double, stddev double, plant string"
    spark.createDataFrame(sensors, names).coalesce(1).write.parquet(f"{folder}/s")
    for short, name in (("e", "envelopes"), ("s", "sensors")):
        (part,) = (folder / short).glob("*.parquet")
        (folder / f"{name}.parquet").write_bytes(part.read_bytes())
    for name in ("feeds", "samples"):
        (folder / f"{name}.parquet").write_bytes(part.read_bytes())
    return str(folder)


def test_late_rows_follow_the_order_of_arrival(spark, tmp_path):
    rows = [
        _record(0, 300, 1.0),
        _record(1, 2, 1.0),  # behind, but in the first period there is no watermark
        _record(2, 400, 2.0),
        _record(3, 20, 3.0),  # both of its windows are closed
        _record(3, 20, 3.0),  # a copy counts too
        _record(4, 21, None, units=None),
        _record(0, 370, 1.0, partition=1),
        _record(5, 800, 1.0),
        _record(6, 392, 1.0),  # one window is closed, the other ends after the watermark
    ]
    tables = _tables(spark, tmp_path, rows)
    folder = str(tmp_path / "late")
    for _ in range(2):  # a second run over the same records replaces the counts
        late = late_windows.stream_late_rows(spark, tables, folder)
        assert assert_matches_sql(late, late_windows.STREAM_LATE_ROWS_SQL, tables) == 5
    repaired = late_windows.late_window_repair(spark, tables)
    assert assert_matches_sql(repaired, late_windows.LATE_WINDOW_REPAIR_SQL, tables) == 5


def test_late_windows_are_mended_reading_each_body_once(spark, tmp_path, monkeypatch):
    rows = [_record(0, 300, 1.0), _record(1, 2, 1.0), _record(2, 400, 2.0), _record(3, 20, 3.0), _record(3, 20, 3.0)]
    rows += [_record(4, 391, 5.0), _record(5, 355, 4.0), _record(7, 800, 1.0), _record(8, 392, 6.0), _record(0, 730, 1.0, partition=1)]
    tables, bodies = _tables(spark, tmp_path, rows), spark.sparkContext.accumulator(0)

    def seen(body):
        bodies.add(1)
        return body

    records = common.envelopes(spark, tables).withColumn("value", F.udf(seen, "binary")("value"))
    monkeypatch.setattr(common, "envelopes", lambda *_: records)
    monkeypatch.setattr(late_windows, "LATE_BLOCK_OFFSETS", 2)  # periods reach across blocks and change within them
    repaired = late_windows.late_window_repair(spark, tables)
    assert bodies.value == len(rows)
    assert assert_matches_sql(repaired, late_windows.LATE_WINDOW_REPAIR_SQL, tables) == 3


def test_order_of_arrival_takes_one_pass_over_the_archive(spark, tmp_path, monkeypatch):
    rows = [_record(0, 300, 1.0), _record(1, 2, 1.0), _record(2, 361, 2.0), _record(3, 359.5, 3.0), _record(4, 20, 3.0)]
    # The newest record of the first period comes after the second one began, so it doesn't count for that one's watermark.
    rows += [_record(5, 292, 5.0), _record(6, 296, 5.0), _record(7, 721, 1.0), _record(8, 350, 6.0), _record(9, 726, 6.0)]
    rows += [_record(0, 306, 1.0, partition=1), _record(1, 301, 1.0, partition=1), _record(2, 720, 4.0, partition=1)]
    tables, stamps = _tables(spark, tmp_path, rows), spark.sparkContext.accumulator(0)

    def seen(at):
        stamps.add(1)
        return at

    once = F.udf(seen, "long").asNondeterministic()  # so that filters don't call it again
    stamp = F.timestamp_micros(once(F.unix_micros("timestamp")))
    records = common.envelopes(spark, tables).withColumn("timestamp", stamp)
    monkeypatch.setattr(common, "envelopes", lambda *_: records)
    for size in (1, 3, 1 << 16):
        monkeypatch.setattr(late_windows, "LATE_BLOCK_OFFSETS", size)
        before = stamps.value
        repaired = late_windows.late_window_repair(spark, tables)
        assert stamps.value - before == 2 * len(rows)  # one pass for the order of arrival, one for the readings
        assert assert_matches_sql(repaired, late_windows.LATE_WINDOW_REPAIR_SQL, tables) > 0


def test_reloading_a_day_replaces_it_and_leaves_the_others(spark, tmp_path):
    rows = [_record(0, 0, 1.0), _record(1, 0, 1.0), _record(2, 5, 2.0), _record(3, 1500, 3.0)]
    tables = _tables(spark, tmp_path, rows)
    folder = str(tmp_path / "store")
    first = archive.daily_archive_load(spark, tables, folder).collect()
    assert sorted(map(tuple, first)) == [(T0.date(), 3, 1, 0, 2), (T0.date() + dt.timedelta(days=1), 1, 0, 0, 1)]
    # The first day comes again with one reading only, of a machine that isn't the sensor's.
    again = common.envelopes(spark, tables).where("offset = 0").selectExpr(
        "key", "CAST(replace(CAST(value AS STRING), 'press', 'dryer') AS BINARY) AS value", "timestamp"
    )
    for _ in range(2):
        archive.load_days(again, common.catalog(spark, tables), folder, [T0.date()])
        ledger = sorted(map(tuple, archive.day_ledger(spark, folder).collect()))
        assert ledger == [(T0.date(), 1, 0, 1, 0), (T0.date() + dt.timedelta(days=1), 1, 0, 0, 1)]
        assert [r["value"] for r in archive.stored_readings(spark, folder).collect()] == [3.0]
        assert [r["reason"] for r in archive.quarantined_readings(spark, folder).collect()] == ["wrong_machine"]


def test_spells_and_levels_reach_across_silent_hours(spark, tmp_path):
    minutes = [(0, 1.0), (50, 2.0), (55, 1.0), (170, 1.0), (171, 3.0), (171, 1.0), (172, 1.0), (240, 1.0)]
    tables = _tables(spark, tmp_path, [_record(k, m, v) for k, (m, v) in enumerate(minutes)])
    spells = {(r["n"], r["value"]) for r in series.stuck_sensors(spark, tables).collect()}
    assert spells == {(2, 1.0)}
    assert assert_matches_sql(series.stuck_sensors(spark, tables), series.STUCK_SENSORS_SQL, tables) == 2
    hours = assert_matches_sql(series.time_weighted_average(spark, tables), series.TIME_WEIGHTED_AVERAGE_SQL, tables)
    assert hours == 4
    assert assert_matches_sql(series.outlier_context(spark, tables), series.OUTLIER_CONTEXT_SQL, tables) == 8
