"""Structured Streaming jobs for ingestion, and for live tables and alerts over the log of landed lines.

No job uses a watermark, because files can arrive days late and late data must not be dropped.
"""
