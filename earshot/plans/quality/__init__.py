"""Data quality checks for missing, duplicate, misspelled and malformed input."""
