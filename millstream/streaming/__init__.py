"""Structured Streaming: starting queries, exactly-once sinks and stream jobs."""
from millstream.streaming.sinks import (
    add_totals,
    changelog_sink,
    read_changelog,
    read_latest_version,
    replace_rows,
    snapshot_sink,
    versioned_merge_sink,
)

__all__ = [
    "add_totals",
    "changelog_sink",
    "read_changelog",
    "read_latest_version",
    "replace_rows",
    "snapshot_sink",
    "versioned_merge_sink",
]
