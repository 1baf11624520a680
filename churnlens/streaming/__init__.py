"""Structured Streaming jobs over landing folders of delta files."""

from churnlens.streaming.delta_stream import (
    read_delta_history,
    read_delta_stream,
    run_to_completion,
    start_churn_report,
    start_daily_update_counts,
    start_delta_ingest,
    start_silent_customers,
    start_windowed_counts,
)

__all__ = [
    "read_delta_history",
    "read_delta_stream",
    "run_to_completion",
    "start_churn_report",
    "start_daily_update_counts",
    "start_delta_ingest",
    "start_silent_customers",
    "start_windowed_counts",
]
