"""Exact reports on the cleaned orders. Resent records are not deduplicated unless a report says otherwise."""
