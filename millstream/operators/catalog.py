"""Catalog operators: validate, filter and enrich readings by sensor name.

The catalog is a dimension table whose size grows with the fleet, not with
the readings, so joins against it are broadcast after a size check and the
large reading side is never shuffled for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.names import normalize_names
from millstream.session import bounded_broadcast

ALL = "all"


def _is_all(selector: str | None) -> bool:
    return selector is None or selector.lower() == ALL


def known_sensors(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep readings whose ``sensor`` is a catalog sensor, exactly; NULL never is."""
    names = bounded_broadcast(catalog.select("sensor"))
    return readings.join(names, "sensor", "left_semi").select(*readings.columns)


def split_by_pair(readings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings by whether ``(machine, sensor)`` is a catalog pair.

    Returns ``(valid, rejected)``; a NULL machine or sensor is rejected.  The
    two parts add up to the input.
    """
    pairs = bounded_broadcast(catalog.select("machine", "sensor"))
    valid = readings.join(pairs, ["machine", "sensor"], "left_semi").select(*readings.columns)
    rejected = readings.join(pairs, ["machine", "sensor"], "left_anti").select(*readings.columns)
    return valid, rejected


def enrich(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog columns the readings lack, by ``sensor``.

    A left join: every reading is kept, and an unknown or NULL sensor gets
    NULLs.  The reading's own machine and units stay as they are.
    """
    extra = [c for c in catalog.columns if c not in readings.columns]
    side = bounded_broadcast(catalog.select(F.col("sensor").alias("_catalog_sensor"), *extra))
    joined = readings.join(side, readings["sensor"] == side["_catalog_sensor"], "left")
    return joined.select(*readings.columns, *extra)


def conform(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fold names, validate against the catalog and tag each reading.

    Adds ``mean``, ``stddev``, ``plant`` (NULL if the catalog has no plant),
    ``catalog_machine``, ``catalog_units`` and ``reason``: NULL for a valid
    reading, ``'unknown_sensor'`` when the folded sensor is NULL or not in
    the catalog, otherwise ``'wrong_machine'`` when the folded machine is
    NULL or not the sensor's catalog machine.  Rows are never dropped, so one
    pass feeds both the valid table and the quarantine.
    """
    folded = normalize_names(readings)
    plant = F.col("plant") if "plant" in catalog.columns else F.lit(None).cast("string")
    side = bounded_broadcast(
        catalog.select(
            F.col("sensor").alias("_catalog_sensor"),
            F.col("machine").alias("catalog_machine"),
            F.col("units").alias("catalog_units"),
            "mean",
            "stddev",
            plant.alias("plant"),
        )
    )
    joined = folded.join(side, folded["sensor"] == side["_catalog_sensor"], "left")
    reason = (
        F.when(F.col("_catalog_sensor").isNull(), F.lit("unknown_sensor"))
        .when(
            F.col("machine").isNull() | (F.col("machine") != F.col("catalog_machine")),
            F.lit("wrong_machine"),
        )
    )
    return joined.select(
        *folded.columns,
        "mean",
        "stddev",
        "plant",
        "catalog_machine",
        "catalog_units",
        reason.alias("reason"),
    )


def valid_readings(tagged: DataFrame) -> DataFrame:
    """The valid side of ``conform``."""
    return tagged.where(F.col("reason").isNull())


def rejected_readings(tagged: DataFrame) -> DataFrame:
    """The quarantine side of ``conform``."""
    return tagged.where(F.col("reason").isNotNull())


def check_selectors(catalog: DataFrame, machine: str | None, sensor: str | None) -> None:
    """Raise ``ValueError`` for an unknown sensor or a sensor not on the machine.

    An unknown machine with sensor ``all`` is not an error; it selects
    nothing.  Selectors are compared after lower-casing.
    """
    if _is_all(sensor):
        return
    row = (
        catalog.where(F.col("sensor") == F.lower(F.lit(sensor)))
        .select("machine", (F.col("machine") == F.lower(F.lit(machine or ALL))).alias("on"))
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError(f"unknown sensor selector {sensor!r}")
    if not _is_all(machine) and not row[0]["on"]:
        raise ValueError(
            f"sensor selector {sensor!r} is not on machine {machine!r} "
            f"(its machine is {row[0]['machine']!r})"
        )


def select_readings(
    readings: DataFrame,
    catalog: DataFrame,
    machine: str | None = ALL,
    sensor: str | None = ALL,
) -> DataFrame:
    """Readings of one machine, one sensor, or one valid pair; ``all`` adds no test.

    Selectors may be in any letter case.  The readings' names should already
    be folded (``normalize_names``).
    """
    check_selectors(catalog, machine, sensor)
    cond = F.lit(True)
    if not _is_all(machine):
        cond = cond & (F.col("machine") == F.lower(F.lit(machine)))
    if not _is_all(sensor):
        cond = cond & (F.col("sensor") == F.lower(F.lit(sensor)))
    return readings.where(cond)


def sensors_of(df: DataFrame, catalog: DataFrame, machine_col: str = "machine") -> DataFrame:
    """One row per input row and catalog sensor on its machine (inner join).

    Adds ``sensor`` and ``units`` from the catalog; an unknown machine yields
    no rows.
    """
    side = bounded_broadcast(
        catalog.select(
            F.col("machine").alias("_catalog_machine"),
            F.col("sensor").alias("sensor"),
            F.col("units").alias("units"),
        )
    )
    keep = [c for c in df.columns if c not in ("sensor", "units")]
    joined = df.join(side, df[machine_col] == side["_catalog_machine"], "inner")
    return joined.select(*keep, "sensor", "units")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union all feeds by column name, keeping duplicates."""
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    return reduce(lambda a, b: a.unionByName(b), feeds)
