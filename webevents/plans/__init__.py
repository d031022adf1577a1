"""Batch jobs that backfill, repair, update and compact stored results. Each is safe to interrupt and rerun."""
