"""Readers for position reports: typed tables, raw report files and streams."""
