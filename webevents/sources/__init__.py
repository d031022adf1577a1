"""Data sources: topics, stored tables, CSV exports and the event generator."""
