"""Data sources: Parquet tables, table replays, Kafka and JSON Lines directories."""
