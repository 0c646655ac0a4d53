"""Incremental maintenance of reports from event feeds read with Structured Streaming."""
