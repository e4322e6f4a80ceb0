"""Streaming jobs on small envelope folders, one file per micro-batch.

The readings here are made up for the tests: a single sensor reporting once a
minute, so every window mean is known by hand.  Each test writes its input
files itself and feeds them to the stream one at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from millstream.schemas import ENVELOPE_SCHEMA
from millstream.session import run_folder
from millstream.sources.topic import read_envelope_stream
from millstream.streaming import jobs
from millstream.session import list_names
from millstream.streaming.sinks import changelog_sink, read_changelog, read_latest_version, versioned_merge_sink

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
CATCH_UP = {"availableNow": True}


def _record(minute: float, value: float, sensor: str = "mass", units: str = "kg", offset: int = 0):
    ts = T0 + dt.timedelta(minutes=minute)
    body = {"sensor": sensor, "machine": "press", "units": units, "time": int(ts.timestamp() * 1000), "value": value}
    return (sensor.encode(), json.dumps(body).encode(), "readings", 0, offset, ts, 0)


class Feed:
    """A folder the stream watches; ``add`` lands one Parquet file (one micro-batch)."""

    def __init__(self, spark, root):
        self.spark = spark
        self.path = f"{root}/envelopes"
        self.n = 0

    def add(self, rows):
        df = self.spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(self.path)
        self.n += len(rows)

    def stream(self):
        return read_envelope_stream(self.spark, self.path, max_files_per_trigger=1)

    def table(self):
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path)


@pytest.fixture()
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path))


def _folder(spark) -> str:
    return run_folder(spark, f"test-{uuid.uuid4().hex[:8]}")


def _means(df, key="key"):
    return {r[key]: r["value"] for r in df.collect()}


def _late_input(feed):
    feed.add([_record(m, 1.0, offset=m) for m in range(21)])  # 00:00 .. 00:20, watermark 00:19
    feed.add([_record(21, 1.0, offset=21)])
    feed.add([_record(2, 100.0, offset=22)])  # lands in [23:55, 00:05) and [00:00, 00:10)


def _window(df, start_minute):
    start = T0 + dt.timedelta(minutes=start_minute)
    rows = [r for r in df.collect() if r["window_start"].replace(tzinfo=dt.timezone.utc) == start]
    assert len(rows) == 1, rows
    return rows[0]["value"]


@pytest.fixture()
def catalog(spark):
    rows = [("mass", "press", "kg", 1.0, 1.0, "p"), ("speed", "press", "kg", 1.0, 1.0, "p")]
    return spark.createDataFrame(rows, "sensor string, machine string, units string, mean double, stddev double, plant string")


def test_windowed_job_rejects_an_unknown_mode(spark, feed):
    feed.add([_record(0, 1.0)])
    with pytest.raises(ValueError):
        jobs.run_windowed_average(feed.stream(), _folder(spark), "sometimes")


def test_stored_versions_stay_few_over_many_batches_restarts_and_replays(spark, tmp_path):
    log, merged, newest = str(tmp_path / "log"), str(tmp_path / "merged"), {}

    def sinks():
        return changelog_sink(log, ["k"], every=3), versioned_merge_sink(merged, lambda old, new: new if old is None else old.union(new))

    changes, merge = sinks()
    for batch_id in range(11):
        rows = [(k, batch_id) for k in {None, batch_id, batch_id // 2}] if batch_id != 4 else []
        newest |= dict(rows)
        batch = spark.createDataFrame(rows, "k int, v int").coalesce(1)
        if batch_id == 6:
            changes, merge = sinks()  # as after a restart
        for _ in range(1 + (batch_id in (3, 7))):  # some batches are replayed
            changes(batch, batch_id)
            merge(batch, batch_id)
        assert dict(read_changelog(spark, log, ["k"]).collect()) == newest
    assert (len(list_names(spark, log)), len(list_names(spark, merged))) == (5, 3)
    assert read_latest_version(spark, merged).count() == 3 * 10 - 1  # batch 0 changed two keys


def test_first_changes_are_stored_once(spark, tmp_path):
    log = str(tmp_path / "log")
    changelog_sink(log, ["k"])(spark.createDataFrame([(1, 2)], "k int, v int"), 0)
    assert list_names(spark, log) == ["changes=0"]
    assert read_changelog(spark, log, ["k"]).collect() == [(1, 2)]
