"""Queries and jobs over scraped property listings."""
