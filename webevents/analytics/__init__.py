"""Batch reports on archived events: visits, navigation, users, campaigns and traffic."""
