"""Catalog operators on small hand-built tables, and their split properties.

The catalog and readings below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millstream.functions.names import normalize_names
from millstream.operators.catalog import (
    conform,
    enrich,
    known_sensors,
    merge_feeds,
    rejected_readings,
    select_readings,
    sensors_of,
    split_by_pair,
    valid_readings,
)
from millstream.plans import common
from millstream.sources.catalog import sensor_catalog

CATALOG_DDL = "sensor string, machine string, units string, mean double, stddev double, plant string"
READING_DDL = "key string, sensor string, machine string, units string, time bigint, value double"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("mass", "scale", "kg", 10.0, 1.0, "north"),
        ("rotation", "press", "rpm", 500.0, 20.0, "north"),
        ("vibration", "press", "mm/s", 3.0, 0.5, "south"),
    ]
    return sensor_catalog(spark.createDataFrame(rows, CATALOG_DDL), extra=("plant",))


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("mass", "mass", "scale", "kg", 1, 9.5),
        ("Mass", "MASS", "Scale", "kg", 2, 10.5),
        ("rotation", "rotation", "scale", "rpm", 3, 480.0),  # wrong machine
        ("ghost", "ghost", "press", "V", 4, 1.0),  # unknown sensor
        ("vibration", "vibration", None, "mm/s", 5, 3.1),  # no machine
        (None, None, None, None, None, None),  # a body that did not parse
    ]
    return normalize_names(spark.createDataFrame(rows, READING_DDL))


def test_catalog_rejects_repeated_sensors(spark):
    rows = [("mass", "scale", "kg", 1.0, 1.0), ("mass", "press", "kg", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "sensor string, machine string, units string, mean double, stddev double")
    with pytest.raises(ValueError, match="repeated"):
        sensor_catalog(df)


def test_catalog_requires_its_columns(spark):
    with pytest.raises(ValueError, match="lacks"):
        sensor_catalog(spark.createDataFrame([("mass",)], "sensor string"))


def test_known_sensors_drops_unknown_and_null_names(readings, catalog):
    got = sorted(r["sensor"] for r in known_sensors(readings, catalog).collect())
    assert got == ["mass", "mass", "rotation", "vibration"]


def test_pair_split_adds_up_to_the_input(readings, catalog):
    valid, rejected = split_by_pair(readings, catalog)
    assert valid.count() + rejected.count() == readings.count()
    assert sorted(r["time"] for r in valid.collect()) == [1, 2]


def test_conform_tags_each_reading_once(readings, catalog):
    tagged = conform(readings, catalog)
    reasons = {r["time"]: r["reason"] for r in tagged.collect()}
    assert reasons == {1: None, 2: None, 3: "wrong_machine", 4: "unknown_sensor", 5: "wrong_machine", None: "unknown_sensor"}
    assert valid_readings(tagged).count() + rejected_readings(tagged).count() == readings.count()
    plants = {r["time"]: r["plant"] for r in valid_readings(tagged).collect()}
    assert plants == {1: "north", 2: "north"}


def test_enrich_keeps_every_row_and_its_own_columns(readings, catalog):
    out = enrich(readings, catalog)
    assert out.count() == readings.count()
    assert out.columns == readings.columns + ["mean", "stddev", "plant"]
    ghost = out.where(F.col("sensor") == "ghost").first()
    assert ghost["mean"] is None and ghost["units"] == "V"


def test_machine_expansion_yields_the_sensors_on_each_machine(spark, catalog):
    machines = spark.createDataFrame([(1, "press"), (2, "scale"), (3, "mill")], "feed int, machine string")
    got = sorted((r["feed"], r["sensor"]) for r in sensors_of(machines, catalog).collect())
    assert got == [(1, "rotation"), (1, "vibration"), (2, "mass")]


@pytest.mark.parametrize(
    ("machine", "sensor", "times"),
    [
        ("all", "all", [1, 2, 3, 4, 5, None]),
        ("ALL", None, [1, 2, 3, 4, 5, None]),
        ("SCALE", "all", [1, 2, 3]),
        ("all", "Rotation", [3]),
        ("Scale", "MASS", [1, 2]),
        ("mill", "all", []),  # an unknown machine selects nothing
    ],
)
def test_selectors_in_any_case(readings, catalog, machine, sensor, times):
    got = [r["time"] for r in select_readings(readings, catalog, machine, sensor).collect()]
    assert sorted(got, key=lambda t: (t is None, t)) == times


@pytest.mark.parametrize(("machine", "sensor"), [("all", "ghost"), ("scale", "rotation"), ("mill", "mass")])
def test_bad_selectors_raise(readings, catalog, machine, sensor):
    with pytest.raises(ValueError):
        select_readings(readings, catalog, machine, sensor)


def test_feed_union_keeps_duplicates(readings):
    assert merge_feeds(readings, readings).count() == 2 * readings.count()
    with pytest.raises(ValueError):
        merge_feeds()


def test_conform_splits_the_archive_without_loss(spark, tiny):
    tagged = common.conformed(spark, tiny)
    total = common.envelopes(spark, tiny).count()
    assert valid_readings(tagged).count() + rejected_readings(tagged).count() == total
