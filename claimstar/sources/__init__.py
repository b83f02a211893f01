"""Readers for the claims system's tables and storage for the warehouse tables."""
