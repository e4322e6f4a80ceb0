"""DataFrame operators: catalog joins, feeds, aggregates, quality reports,
statistics and sketches.  Each works on batch tables; those without ordering
or multi-pass logic also work on streams."""

from millstream.operators.aggregate import (
    average_by,
    average_of_windows,
    window_counts,
    windowed_average,
    with_lateness,
)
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
from millstream.operators.views import query_view

__all__ = [
    "average_by",
    "average_of_windows",
    "conform",
    "enrich",
    "known_sensors",
    "merge_feeds",
    "query_view",
    "rejected_readings",
    "select_readings",
    "sensors_of",
    "split_by_pair",
    "valid_readings",
    "window_counts",
    "windowed_average",
    "with_lateness",
]
