"""The sensor catalog: one dimension row per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.schemas import CATALOG_COLUMNS


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalog table (Parquet) as it is."""
    return spark.read.parquet(path)


def sensor_catalog(catalog: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Check and shape a catalog: ``sensor, machine, units, mean, stddev`` (+ ``extra``).

    Any table with these columns can stand in, so users may pass their own
    catalog to every job.  Each sensor must appear once; duplicates would
    multiply readings in every enrichment join, so they raise ``ValueError``.
    """
    missing = [c for c in (*CATALOG_COLUMNS, *extra) if c not in catalog.columns]
    if missing:
        raise ValueError(f"catalog lacks columns {missing}")
    shaped = catalog.select(
        F.col("sensor").cast("string"),
        F.col("machine").cast("string"),
        F.col("units").cast("string"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        *[F.col(c) for c in extra],
    )
    dupes = (
        shaped.groupBy("sensor").count().where("count > 1 OR sensor IS NULL").limit(5).collect()
    )
    if dupes:
        names = ", ".join(repr(r["sensor"]) for r in dupes)
        raise ValueError(f"catalog sensors must be unique and non-NULL; repeated: {names}")
    return shaped
