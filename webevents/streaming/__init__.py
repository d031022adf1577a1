"""Structured Streaming jobs: the main application, additional live aggregations, and replays of recorded topics."""
