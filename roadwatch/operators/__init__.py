"""Batch and streaming-safe detectors over typed position reports."""
