"""A health-insurance claims warehouse on Spark: loads, reports, audits, streams and models."""

__version__ = "0.1.0"
