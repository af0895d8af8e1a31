"""Data quality checks for stored tables and pre-load audits of the source data."""
