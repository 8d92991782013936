"""Receivables lifecycle processing on Spark: ingestion, aggregation, reconciliation and analytics."""

__version__ = "0.1.0"
