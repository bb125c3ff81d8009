"""Streaming jobs and their exactly-once commit helper."""
