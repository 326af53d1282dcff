"""Structured Streaming jobs: exact de-duplicating ingestion and running totals."""

from cohortlens.streaming.jobs import (
    code_usage_monthly,
    current_state,
    ingest_distinct_lines,
    line_stream,
    physician_totals,
    start_state_updates,
)

__all__ = [
    "code_usage_monthly",
    "current_state",
    "ingest_distinct_lines",
    "line_stream",
    "physician_totals",
    "start_state_updates",
]
