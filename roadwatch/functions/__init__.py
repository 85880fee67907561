"""Column expressions shared by the detectors and the ingest."""
