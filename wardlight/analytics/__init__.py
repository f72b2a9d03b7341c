"""Exact analytics on hospitals, diagnoses, services and patients over the full encounter table.

Encounters are pre-aggregated by day, month or age, so window partition size is bounded by the date or
age range rather than by the number of encounters per hospital or patient.
"""
