"""Partner reports. A partner is a single branch of a store."""
