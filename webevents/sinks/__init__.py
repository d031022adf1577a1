"""Data sinks: Parquet and CSV files, append-only results and versioned tables.

No sink overwrites or deletes previously written files. New files are written to a hidden staging directory and then
renamed into place, so readers never see a partial write and a job can be stopped at any point and rerun.
"""
