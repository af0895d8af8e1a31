"""Column expressions for the business rules and conversions shared by all jobs."""
