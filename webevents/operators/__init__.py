"""Reusable DataFrame transformations: parsing, windowing, sessionization, ordered scans and graph algorithms."""
