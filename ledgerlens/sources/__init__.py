"""Readers of the AP tables, CSV export ingestion, and sinks."""
