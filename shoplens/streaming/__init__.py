"""Structured Streaming jobs: live counters, ingestion, alerts and sessions."""
