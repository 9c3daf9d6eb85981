"""Spark warehouse loads, data quality checks and analytics for a music service's logs and catalog."""

__version__ = "0.1.0"
