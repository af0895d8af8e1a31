"""Streaming table updates from files in a landing directory, with exactly-once semantics across restarts."""
