"""Build and update the eight warehouse tables, individually or together in one run."""
