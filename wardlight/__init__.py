"""Ingestion, reporting and analytics for hospital encounter data on Apache Spark.

Hospitals send visits as nested JSON documents. Wardlight flattens them into a date-partitioned
encounter table, maintains that table and runs reports and analytical queries on it.
"""

__version__ = "0.1.0"
