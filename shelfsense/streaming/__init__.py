"""Incremental processing of feed deliveries with Structured Streaming."""
