"""Structured Streaming versions of the event and demand jobs."""

from readership.streaming.demand import demand_monthly_stream, read_demand_monthly
from readership.streaming.events import (
    download_events_stream,
    monthly_downloads_stream,
    read_ingested_events,
    read_monthly_downloads,
    usage_events_dedup_stream,
    usage_events_ingest_stream,
)
from readership.streaming.sessions import compact_sessions, read_reading_sessions, reading_sessions_stream

__all__ = [
    "compact_sessions",
    "demand_monthly_stream",
    "download_events_stream",
    "monthly_downloads_stream",
    "read_demand_monthly",
    "read_ingested_events",
    "read_monthly_downloads",
    "read_reading_sessions",
    "reading_sessions_stream",
    "usage_events_dedup_stream",
    "usage_events_ingest_stream",
]
