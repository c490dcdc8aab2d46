"""Incremental maintenance of the test history with Structured Streaming."""
