"""Locating the input tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

TELEMETRY_MESSAGES = "telemetry_messages"
READING_MESSAGES = "reading_messages"
DEAD_LETTER_MESSAGES = "dead_letter_messages"
SENSOR_METRICS = "sensor_metrics"
FAULT_INJECTIONS = "fault_injections"
READING_FAULT_INJECTIONS = "reading_fault_injections"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
