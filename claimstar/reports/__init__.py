"""Business reports and summary tables over a loaded warehouse."""
