"""Order, promotion and cashback analytics for a restaurant platform, on Spark."""

__version__ = "0.1.0"
