"""Parsing, profiling and classification of labelled measurement CSV lines."""
