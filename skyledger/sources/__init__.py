"""Data sources: input tables, landed files, the threshold sheet and the web service."""
