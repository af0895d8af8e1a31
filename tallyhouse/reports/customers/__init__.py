"""Customer reports.

Orders are aggregated to one row per customer and day, month or quarter before any window function runs.
This bounds each window partition by the number of periods, even for a shared account with a third of all orders.
"""
