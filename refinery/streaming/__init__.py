"""Structured Streaming jobs for order lines that arrive as CSV files over time."""

from refinery.streaming.lines import (
    fact_stream,
    ingest_line_files,
    lead_time_stream,
    publish_fact_stream,
    publish_report_snapshots,
    read_line_files,
    revenue_stream,
)

__all__ = [
    "fact_stream",
    "ingest_line_files",
    "lead_time_stream",
    "publish_fact_stream",
    "publish_report_snapshots",
    "read_line_files",
    "revenue_stream",
]
