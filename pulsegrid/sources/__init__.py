"""Table readers and topic sources/sinks."""

from pulsegrid.sources.tables import (
    api_requests,
    late_payloads,
    metric_log,
    payload_log,
    read_table,
    reading_log,
)

__all__ = [
    "api_requests",
    "late_payloads",
    "metric_log",
    "payload_log",
    "read_table",
    "reading_log",
]
