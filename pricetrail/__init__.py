"""Build a queryable price history from periodic price snapshots with Spark."""

__version__ = "0.1.0"
