"""Data quality: checks on the warehouse and audits of the source."""
