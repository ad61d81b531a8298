"""Incremental processing of landed uploads with Structured Streaming."""
