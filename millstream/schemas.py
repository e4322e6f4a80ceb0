"""Declared schemas: the topic envelope, the JSON reading body and the catalog.

Schemas are fixed and applied on read; nothing is inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns a topic source delivers for each record.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# The JSON body of one reading; every field is nullable.  ``time`` is epoch
# milliseconds, ``value`` the measurement.
READING_SCHEMA = StructType(
    [
        StructField("sensor", StringType(), True),
        StructField("machine", StringType(), True),
        StructField("units", StringType(), True),
        StructField("time", LongType(), True),
        StructField("value", DoubleType(), True),
    ]
)

READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

# Decoded reading: message key, the five body fields, envelope time.
DECODED_COLUMNS = ["key", *READING_FIELDS, "timestamp"]

# The sensor catalog a user supplies; ``plant`` is optional.
CATALOG_SCHEMA = StructType(
    [
        StructField("sensor", StringType(), False),
        StructField("machine", StringType(), False),
        StructField("units", StringType(), False),
        StructField("mean", DoubleType(), False),
        StructField("stddev", DoubleType(), False),
        StructField("plant", StringType(), True),
    ]
)

CATALOG_COLUMNS = ["sensor", "machine", "units", "mean", "stddev"]
