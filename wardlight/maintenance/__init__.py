"""Batch jobs that load, correct, compact and summarize the encounter table."""
