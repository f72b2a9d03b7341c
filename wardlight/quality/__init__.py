"""Data quality checks for malformed, missing or misparsed values in source data and the encounter table."""
