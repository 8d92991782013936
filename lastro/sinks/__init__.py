"""Output sinks: Parquet tables with idempotent writes, reports and connectors."""
