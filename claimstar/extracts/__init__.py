"""Samples, masked extracts and derived rows, for audits and for populating test environments."""
