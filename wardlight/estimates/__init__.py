"""Approximate aggregations that may trade a small, bounded error for fixed-size state, and random sampling."""
