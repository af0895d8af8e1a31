"""Pure DataFrame transformations for the eight warehouse tables, and their catalog."""
