"""Source schemas and readers."""
