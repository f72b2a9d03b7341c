"""The ten date-range reports, their publication, and batch processing of report requests.

A "patient count" is a count of encounter rows, not of distinct patients. Strings are compared exactly.
"""
