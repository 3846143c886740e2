"""Structured Streaming versions of the incremental jobs (feed landing, live tables, scans)."""
