"""Queries and jobs over the till basket feed."""
