"""Ingestion of text sources: cast valid records and quarantine invalid ones."""
