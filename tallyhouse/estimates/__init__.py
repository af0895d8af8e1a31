"""Approximate aggregations using sketches: bounded-size summaries that combine map-side to avoid shuffling rows."""
