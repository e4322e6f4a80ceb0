"""Conform jobs: validate readings against the catalog, select, enrich, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.names import normalize_names
from millstream.operators import catalog as cat
from millstream.operators import feeds as fd
from millstream.operators import quality
from millstream.plans import common
from millstream.session import run_folder

# Selectors of the per-machine and per-sensor feeds merged by ``feeds_union``.
PRESS_MACHINE = "pl00000-l00-press"
WRAPPER_MACHINE = "pl00000-l00-wrapper"
PRESS_VIBRATION = "pl00000-l00-press-vibration"

R = common.READINGS_PREFIX_SQL
C = common.CONFORMED_PREFIX_SQL
_FOLDED = (
    f"{R}, folded AS (SELECT key, lower(sensor) AS sensor, lower(machine) AS machine, units, time, value, "
    "timestamp FROM readings)"
)
_KNOWN = f"{_FOLDED}, known AS (SELECT * FROM folded WHERE sensor IN (SELECT sensor FROM sensors))"
_COLS = "key, sensor, machine, units, time, value, timestamp"

# Reference SQL (DuckDB, over tables registered under their names).
SENSOR_CATALOG_SQL = "SELECT sensor, machine, units, mean, stddev FROM sensors"
FILTER_KNOWN_SQL = f"{_KNOWN} SELECT {_COLS} FROM known"
FILTER_MACHINE_SQL = f"{_FOLDED} SELECT {_COLS} FROM folded WHERE machine = 'pl00000-l00-press'"
FILTER_SENSOR_SQL = f"{_FOLDED} SELECT {_COLS} FROM folded WHERE sensor = 'pl00000-l00-press-vibration'"
FILTER_PAIR_SQL = (
    f"{_FOLDED} SELECT {_COLS} FROM folded "
    "WHERE machine = 'pl00000-l00-press' AND sensor = 'pl00000-l00-press-vibration'"
)
PAIRS_VALID_SQL = f"""{_KNOWN} SELECT {_COLS} FROM known k
WHERE EXISTS (SELECT 1 FROM sensors c WHERE c.sensor = k.sensor AND c.machine = k.machine)"""
PAIRS_REJECTED_SQL = f"""{_KNOWN} SELECT {_COLS} FROM known k
WHERE NOT EXISTS (SELECT 1 FROM sensors c WHERE c.sensor = k.sensor AND c.machine = k.machine)"""
CATALOG_ENRICH_SQL = f"""{_FOLDED}
SELECT f.key, f.sensor, f.machine, f.units, f.time, f.value, f.timestamp, c.mean, c.stddev, c.plant
FROM folded f LEFT JOIN sensors c ON f.sensor = c.sensor"""
MACHINE_EXPAND_SQL = """
SELECT f.feed_id, c.machine, c.sensor, c.units FROM feeds f JOIN sensors c ON lower(f.machine) = c.machine"""
FEEDS_UNION_SQL = f"""{_FOLDED}
SELECT {_COLS} FROM folded WHERE machine = 'pl00000-l00-press'
UNION ALL SELECT {_COLS} FROM folded WHERE machine = 'pl00000-l00-wrapper'
UNION ALL SELECT {_COLS} FROM folded WHERE sensor = 'pl00000-l00-press-vibration'"""
_SELECTORS = """
sel AS (
    SELECT feed_id, lower(machine) AS m, lower(sensor) AS s,
           lower(machine) IS NULL OR lower(machine) = 'all' AS ma,
           lower(sensor) IS NULL OR lower(sensor) = 'all' AS sa
    FROM feeds
),
chosen AS (
    SELECT sel.feed_id, c.sensor, c.machine FROM sel
    JOIN sensors c ON (sel.ma OR c.machine = sel.m) AND (sel.sa OR c.sensor = sel.s)
)"""
FEED_SELECTION_SQL = f"WITH {_SELECTORS} SELECT feed_id, sensor, machine FROM chosen"
FEED_VALIDATION_SQL = f"""WITH {_SELECTORS},
counted AS (SELECT feed_id, count(*) AS n FROM chosen GROUP BY feed_id),
judged AS (
    SELECT sel.feed_id,
           CASE WHEN NOT sel.sa AND c.sensor IS NULL THEN 'unknown_sensor'
                WHEN NOT sel.sa AND NOT sel.ma AND c.machine <> sel.m THEN 'invalid_pair'
                WHEN coalesce(k.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
           coalesce(k.n, 0) AS n
    FROM sel LEFT JOIN sensors c ON sel.s = c.sensor LEFT JOIN counted k ON sel.feed_id = k.feed_id
)
SELECT feed_id, status, CASE WHEN status = 'ok' THEN n ELSE 0 END AS n_sensors FROM judged"""
FEED_LOAD_SQL = f"""WITH {_SELECTORS},
runs AS (
    SELECT epoch_us(launched) AS begun, seconds, coalesce(loops, 2) AS loops, k.n AS sensors,
           CASE WHEN TRY_CAST(rate AS DOUBLE) > 0 AND isfinite(TRY_CAST(rate AS DOUBLE)) THEN TRY_CAST(rate AS DOUBLE) END AS rate
    FROM feeds JOIN (SELECT feed_id, count(*) AS n FROM chosen GROUP BY feed_id) k USING (feed_id)
    WHERE coalesce(seconds, loops, 2) > 0
),
timed AS (
    SELECT *, begun + coalesce(seconds::DOUBLE, loops / rate, 0) * 1000000 AS until,
           CASE WHEN seconds IS NULL THEN loops ELSE rate * seconds END * sensors AS readings
    FROM runs
),
hours AS (
    SELECT *, unnest(generate_series(begun // 3600000000, greatest(begun // 3600000000, ceil(until / 3600000000)::BIGINT - 1))) AS hour
    FROM timed
)
SELECT timezone('UTC', make_timestamp(hour * 3600000000)) AS hour_start,
       coalesce(sum(readings * CASE WHEN until > begun THEN (least(until, (hour + 1) * 3600000000) - greatest(begun, hour * 3600000000))
                                                         / (until - begun) ELSE 1 END), 0) AS planned,
       count(*) FILTER (readings IS NULL) AS unthrottled
FROM hours GROUP BY hour"""
CONFORM_READINGS_SQL = f"""{C}
SELECT key, sensor, machine, units, time, value, timestamp, label, mean, stddev, plant FROM valid"""
REJECT_READINGS_SQL = f"""{C}
SELECT key, sensor, machine, units, time, value, timestamp, reason FROM tagged WHERE reason IS NOT NULL"""
UNKNOWN_SENSOR_NAMES_SQL = f"""{_FOLDED}
SELECT sensor, count(*) AS n, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM folded WHERE sensor IS NOT NULL AND sensor NOT IN (SELECT sensor FROM sensors) GROUP BY sensor"""
SILENT_SENSORS_SQL = f"""{C}
SELECT sensor, machine FROM sensors WHERE sensor NOT IN (SELECT sensor FROM valid)"""
UNIT_MISMATCH_SQL = f"""{C}
SELECT sensor, units, any_value(catalog_units) AS catalog_units, count(*) AS n
FROM valid WHERE units IS DISTINCT FROM catalog_units GROUP BY sensor, units"""
WRONG_MACHINE_RATE_SQL = f"""{_KNOWN}
SELECT c.machine, count(*) AS n,
       count(*) FILTER (WHERE k.machine IS NULL OR k.machine <> c.machine) AS wrong,
       count(*) FILTER (WHERE k.machine IS NULL OR k.machine <> c.machine) / count(*) AS rate
FROM known k JOIN sensors c ON k.sensor = c.sensor GROUP BY c.machine"""


def _folded(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_names(common.readings(spark, tables))


def sensor_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The checked catalog: sensor, machine, units, mean, stddev."""
    return common.catalog(spark, tables).select("sensor", "machine", "units", "mean", "stddev")


def filter_known(spark: SparkSession, tables: str) -> DataFrame:
    """Folded readings whose sensor is a catalog sensor."""
    return cat.known_sensors(_folded(spark, tables), common.catalog(spark, tables))


def filter_machine(spark: SparkSession, tables: str, machine: str = "PL00000-L00-PRESS") -> DataFrame:
    """Folded readings of one machine; the selector may be in any case."""
    return cat.select_readings(_folded(spark, tables), common.catalog(spark, tables), machine=machine)


def filter_sensor(
    spark: SparkSession, tables: str, sensor: str = "Pl00000-L00-Press-Vibration"
) -> DataFrame:
    """Folded readings of one sensor; an unknown selector raises ``ValueError``."""
    return cat.select_readings(_folded(spark, tables), common.catalog(spark, tables), sensor=sensor)


def filter_pair(
    spark: SparkSession, tables: str, machine: str = PRESS_MACHINE, sensor: str = PRESS_VIBRATION
) -> DataFrame:
    """Folded readings of one machine and sensor pair, checked against the catalog."""
    return cat.select_readings(
        _folded(spark, tables), common.catalog(spark, tables), machine=machine, sensor=sensor
    )


def _known(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    catalog = common.catalog(spark, tables)
    return cat.known_sensors(_folded(spark, tables), catalog), catalog


def pairs_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Known-sensor readings that state the sensor's catalog machine."""
    known, catalog = _known(spark, tables)
    return cat.split_by_pair(known, catalog)[0]


def pairs_rejected(spark: SparkSession, tables: str) -> DataFrame:
    """Known-sensor readings that state another (or no) machine."""
    known, catalog = _known(spark, tables)
    return cat.split_by_pair(known, catalog)[1]


def catalog_enrich(spark: SparkSession, tables: str) -> DataFrame:
    """Every folded reading with the catalog's mean, stddev and plant (NULL if unknown)."""
    return cat.enrich(_folded(spark, tables), common.catalog(spark, tables))


def machine_expand(spark: SparkSession, tables: str) -> DataFrame:
    """Each feed's folded machine expanded to the catalog sensors on it."""
    f = common.feeds(spark, tables).select("feed_id", F.lower("machine").alias("machine"))
    return cat.sensors_of(f, common.catalog(spark, tables))


def feeds_union(spark: SparkSession, tables: str) -> DataFrame:
    """The press and wrapper machine feeds and the press-vibration feed, merged."""
    return cat.merge_feeds(
        filter_machine(spark, tables, PRESS_MACHINE),
        filter_machine(spark, tables, WRAPPER_MACHINE),
        filter_sensor(spark, tables, PRESS_VIBRATION),
    )


def feed_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Each producer feed expanded to the catalog sensors its selectors cover."""
    return fd.feed_selection(common.feeds(spark, tables), common.catalog(spark, tables))


def feed_load(spark: SparkSession, tables: str) -> DataFrame:
    """Readings expected from the launched feeds in each hour, to plan the topic's capacity."""
    return fd.feed_load(common.feeds(spark, tables), common.catalog(spark, tables))


def feed_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each producer feed's selector status and number of selected sensors."""
    return fd.feed_validation(common.feeds(spark, tables), common.catalog(spark, tables))


def write_conformed(tagged: DataFrame, folder: str) -> DataFrame:
    """Write valid readings and the quarantine in one pass over the input.

    Rows land in ``folder/status=valid`` and ``folder/status=rejected``.  The
    returned table has both; its schema is stated, so either side may be empty.
    """
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    cols = list(dict.fromkeys(common.CONFORMED_COLUMNS + common.REJECTED_COLUMNS))
    stored = tagged.select(*cols, status.alias("status"))
    stored.write.partitionBy("status").parquet(folder)
    return tagged.sparkSession.read.schema(stored.schema).parquet(folder)


def _conform_tables(spark: SparkSession, tables: str, catalog: DataFrame | None = None):
    catalog = catalog if catalog is not None else common.catalog(spark, tables)
    tagged = cat.conform(common.labelled(spark, tables), catalog)
    return write_conformed(tagged, run_folder(spark, "conform") + "/readings")


def conform_readings(spark: SparkSession, tables: str, catalog: DataFrame | None = None) -> DataFrame:
    """Validate readings against the catalog and store valid rows and the quarantine.

    ``catalog`` replaces the stored catalog when given.  Returns the valid
    readings table, enriched with mean, stddev and plant.
    """
    return _conform_tables(spark, tables, catalog).where("status = 'valid'").select(*common.CONFORMED_COLUMNS)


def reject_readings(spark: SparkSession, tables: str, catalog: DataFrame | None = None) -> DataFrame:
    """The quarantine table: every reading that fails validation, with the reason."""
    return _conform_tables(spark, tables, catalog).where("status = 'rejected'").select(*common.REJECTED_COLUMNS)


def unknown_sensor_names(spark: SparkSession, tables: str) -> DataFrame:
    """Folded sensor names the catalog lacks, with counts and first and last seen."""
    return quality.unknown_sensor_names(_folded(spark, tables), common.catalog(spark, tables))


def silent_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog sensors with no valid reading."""
    return quality.silent_sensors(common.valid(spark, tables), common.catalog(spark, tables))


def unit_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Valid readings per sensor and unit where the unit is not the catalog's."""
    return quality.unit_mismatch(common.valid(spark, tables))


def wrong_machine_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of known-sensor readings per catalog machine that name another machine."""
    known, catalog = _known(spark, tables)
    return quality.wrong_machine_rate(known, catalog)
