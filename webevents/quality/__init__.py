"""Data quality checks for invalid, duplicate, missing and late messages, and for estimation error in the results."""
