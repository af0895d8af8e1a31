"""Incremental loads that match a full rebuild, even with late-arriving or redelivered records."""
