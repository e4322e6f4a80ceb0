"""millstream: sensor-telemetry analytics on Spark.

Keyed JSON sensor readings arrive on a topic (or as archived envelope
folders).  The package decodes them, validates and enriches them against a
sensor catalog, computes running and windowed averages with watermarks for
late data, runs data-quality and statistics jobs over the archive, and
publishes readings back as keyed records.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code serves batch tables and streams.
"""

from millstream.schemas import CATALOG_SCHEMA, ENVELOPE_SCHEMA, READING_SCHEMA

__all__ = ["CATALOG_SCHEMA", "ENVELOPE_SCHEMA", "READING_SCHEMA"]
