"""Structured Streaming forms of the detectors and of the report ingest."""
