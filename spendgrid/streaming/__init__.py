"""Incremental ingestion with Structured Streaming."""

from spendgrid.streaming.incremental import Landing, incremental_ingest

__all__ = ["Landing", "incremental_ingest"]
