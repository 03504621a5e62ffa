"""Streaming sources and sinks with exactly-once processing across restarts."""
