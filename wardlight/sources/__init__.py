"""Readers and writers for landing directories, the encounter table, JSON exports and stored results."""
