"""Structured Streaming jobs that keep results current as filings and workbooks arrive."""
