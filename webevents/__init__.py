"""Web-event analytics on Spark: transform JSON messages into typed events, windowed metrics, sessions and reports."""

__version__ = "0.1.0"
