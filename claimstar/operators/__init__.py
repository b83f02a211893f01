"""Reusable DataFrame operators for dimensional warehouses, with no claims-specific logic."""
