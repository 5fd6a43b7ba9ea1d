"""Structured Streaming jobs over the incident feed and over arriving extract files."""
