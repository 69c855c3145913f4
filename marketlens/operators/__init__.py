"""Reusable DataFrame operators: ranking, basket counting, keyed tables,
profiles, sketches and classifier steps."""
